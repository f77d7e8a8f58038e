"""Convert texts to templates with typed placeholders and hash their windows, using only built-in Spark SQL.

    Ann drives 120 km in two hours.   ->   <name> drives <num> <unit> in <num> <unit>

Numbers, units and pronouns are detected case-insensitively in any text. Names are detected by capitalisation,
which is only trusted in benchmark items. Each window therefore has a *shape* that encodes its width and which
of its tokens are name wildcards, and documents are hashed using the shapes found in the benchmark items.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame

from forecourt.functions.literals import text_literal

# Numbers that are written as words in benchmark questions.
MAGNITUDES = "dozen hundred thousand million billion".split()
NUMBER_WORDS = """
    zero half one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    first third fourth fifth sixth seventh eighth ninth tenth
""".split() + MAGNITUDES

# Symbols count as units in any position; words count as units only after a number.
UNIT_SYMBOLS = "% $ € £ ¥ °".split()
UNIT_WORDS = """
    mm cm m km meter meters metre metres centimeter centimeters kilometer kilometers kilometre kilometres
    inch inches ft foot feet yard yards mile miles mph kph acre acres hectare hectares
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres gallon gallons cup cups pint pints
    ms s sec second seconds min minute minutes h hr hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros dirham dirhams usd eur percent degree degrees
    watt watts kw kwh volt volts joule joules calorie calories kb mb gb tb
""".split()

# Common sentence-initial words, which are not treated as names even when capitalised.
SENTENCE_OPENERS = """
    a an the this that these those each every all some any no it he she they we you his her their its our your
    if when while after before then there how what which who why where in on at for from of to by with as
    and but or so is are was were do does did can will would find calculate compute suppose assume let given
""".split()

# An item's first word is treated as a verb, not a name, when followed by an article, as in "Name the largest prime".
ARTICLES = "a an the".split()

# Pronouns can change when a name is substituted. Their referents are unknown, so they never count as conflicts.
PRONOUNS = "he she him her his hers himself herself".split()

# Maximum number of words in a name. Longer runs of capitalised words are treated as titles and left unchanged.
MAX_NAME_WORDS = 3

_WORD_END = r"(?![\p{L}\p{M}])"
# The number pattern runs on every word in the corpus, so use a prefix check to reject most words early.
_NUMBER_WORD_PREFIX = "".join(
    f"[{''.join(sorted({word[i] for word in NUMBER_WORDS}))}]" for i in range(3)
)
_NUMBER_WORDS_BY_INITIAL = [
    f"{initial}(?:{'|'.join(word[1:] for word in words)})"
    for initial, words in groupby(sorted(NUMBER_WORDS), lambda word: word[0])
]
_NUMBER_IN_WORDS = (
    f"(?={_NUMBER_WORD_PREFIX})(?:{'|'.join(_NUMBER_WORDS_BY_INITIAL)}){_WORD_END}"
)
_NUMBER_IN_DIGITS = r"(?:[0-9]{1,3}+(?:[\s\p{Z}]++[0-9]{3}(?![0-9])){1,4}+|[0-9]++)(?:[.,/][0-9]++){0,6}+"
# Matches numbers such as "1 500", "3rd", "2.5 million", "twenty-five" and "one hundred and six".
_NUMBER = (
    f"{_NUMBER_IN_DIGITS}(?:(?:st|nd|rd|th| (?:{'|'.join(MAGNITUDES)})){_WORD_END})?"
    rf"|{_NUMBER_IN_WORDS}(?:(?:-| \s*+|(?<=hundred|thousand) and ){_NUMBER_IN_WORDS}){{0,12}}+"
)
# Optional suffix that keeps rates such as "km/h" and "miles per hour" in a single token.
_RATE_SUFFIX = f"(?:(?:/| per )(?:hour|hr|h|minute|min|second|sec|s){_WORD_END})?+"
# A token is a single character from a script written without spaces, a complete number, a word or a unit symbol.
TOKEN_PATTERN = rf"[\x{{3040}}-\x{{30FF}}\x{{4E00}}-\x{{9FFF}}]|{_NUMBER}|[\p{{L}}\p{{M}}]++{_RATE_SUFFIX}|[{''.join(UNIT_SYMBOLS)}]"


def with_token_keys(texts: DataFrame) -> DataFrame:
    """Add lowercase ``tokens`` and their ``keys``, which are hashes that match for interchangeable tokens.

    Numbers and units share one key, since "$5" may be rewritten as "5 euros". Plurals share the key of their singular.
    """
    key_expr = f"""xxhash64(CASE
        WHEN {_is_number("word")} OR word {_sql_in_list(UNIT_SYMBOLS + UNIT_WORDS)} THEN '<quantity>'
        WHEN word {_sql_in_list(PRONOUNS)} THEN '<pronoun>'
        WHEN endswith(word, 's') THEN trim(TRAILING 's' FROM word)
        ELSE word END)"""
    tokens_expr = f"regexp_extract_all(lower(coalesce(text, '')), {text_literal(TOKEN_PATTERN)}, 0)"
    return texts.selectExpr("*", f"{tokens_expr} AS tokens").selectExpr(
        "*", f"transform(tokens, word -> {key_expr}) AS keys"
    )


def with_template(items: DataFrame) -> DataFrame:
    """Apply :func:`with_token_keys` and add ``template``, with tokens replaced by placeholders where applicable."""
    placeholder_expr = rf"""CASE
        WHEN {_is_number("word")} THEN '<num>'
        WHEN word {_sql_in_list(UNIT_SYMBOLS)} THEN '<unit>'
        WHEN word {_sql_in_list(UNIT_WORDS)} AND {_is_number("get(tokens, i - 1)")} THEN '<unit>'
        WHEN word {_sql_in_list(PRONOUNS)} THEN '<pronoun>'
        WHEN i = 0 AND get(tokens, 1) {_sql_in_list(ARTICLES)} THEN word
        WHEN get(written, i) RLIKE r'^\p{{Lu}}.*\p{{Ll}}' AND word NOT {_sql_in_list(SENTENCE_OPENERS)} THEN '<name>'
        ELSE word END"""
    title_pattern = f"array_repeat('<name>', {MAX_NAME_WORDS + 1})"
    starts_expr = f"sequence(greatest(i - {MAX_NAME_WORDS}, 0), i)"
    in_title = f"kind = '<name>' AND exists({starts_expr}, start -> slice(kinds, start + 1, size({title_pattern})) = {title_pattern})"
    cased_tokens_expr = f"regexp_extract_all(coalesce(text, ''), {text_literal(f'(?i){TOKEN_PATTERN}')}, 0)"
    return (
        with_token_keys(items)
        .selectExpr(
            "*", f"explode(array({cased_tokens_expr})) AS written"
        )  # Evaluate once per row, not once per token
        .selectExpr("*", f"transform(tokens, (word, i) -> {placeholder_expr}) AS kinds")
        .selectExpr(
            "*",
            f"transform(kinds, (kind, i) -> if({in_title}, tokens[i], kind)) AS template",
        )
        .drop("text", "written", "kinds")
    )


def template_shape(width: str, wildcard_mask: str = "0") -> str:
    """Build SQL for the shape that hashes the keys of ``width`` tokens, skipping positions set in ``wildcard_mask``."""
    return f"(shiftleft(1, {width}) + {wildcard_mask})"


def literal_shape(width: str) -> str:
    """Build SQL for the shape that hashes ``width`` tokens verbatim."""
    return f"-shiftleft(1, {width})"


def shape_width() -> str:
    return "length(bin(abs(shape))) - 1"


def window_hash(max_width: int) -> str:
    """Build SQL that hashes the window with the given ``shape`` starting at ``position`` in ``tokens`` and ``keys``."""
    offsets = range(max_width)
    token_exprs = (
        f"if(shape < {-1 << offset}, tokens[position + {offset}], NULL)"
        for offset in offsets
    )
    key_exprs = (
        f"if(shape >= {2 << offset} AND (shape & {1 << offset}) = 0, keys[position + {offset}], NULL)"
        for offset in offsets
    )
    return f"if(shape < 0, xxhash64(shape, {', '.join(token_exprs)}), xxhash64(shape, {', '.join(key_exprs)}))"


def _sql_in_list(words: list[str]) -> str:
    return f"IN ({', '.join(map(text_literal, words))})"


def _is_number(token_expr: str) -> str:
    """Build a SQL predicate for numeric tokens. Only number and rate tokens can contain a space, hyphen or slash."""
    is_compound = " OR ".join(
        f"contains({token_expr}, '{separator}')" for separator in " -/"
    )
    return f"({token_expr} BETWEEN '0' AND ':' OR {token_expr} {_sql_in_list(NUMBER_WORDS)} OR {is_compound})"
