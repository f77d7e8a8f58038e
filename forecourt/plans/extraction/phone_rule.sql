-- What counts as a phone number, with Unicode white space and digits spelled out.
SELECT '(\+212|00212|0)[\s\p{Z}]*[5-7]([\s\p{Z}.\-]*\p{Nd}){8}' AS phone
