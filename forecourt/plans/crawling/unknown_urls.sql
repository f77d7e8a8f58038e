-- The first offer of every found URL that the frontier lacks.
SELECT DISTINCT ON (url) url, discovered, batch_seq FROM found_urls ANTI JOIN seen_urls USING (url) ORDER BY batch_seq
