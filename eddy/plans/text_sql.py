"""DuckDB SQL stating what the plain-document n-gram job returns."""

_STOP = ("'the', 'of', 'and', 'to', 'in', 'a', 'is', 'for', 'on', 'with', 'as', 'by', 'an', 'be', "
         "'have', 'it', 'that', 'was', 'are', 'from', 'at', 'this', 'or', 'not', 'but', 'which'")

TOP_NGRAMS_DOCUMENTS_SQL = f"""WITH norm AS (
  SELECT doc_id, regexp_replace(regexp_replace(lower(regexp_replace(text, '[\\t\\n\\r\\f]', ' ', 'g')),
                                               '[^a-z. ]', '', 'g'), '\\.', '', 'g') AS t
  FROM documents WHERE text IS NOT NULL),
tok AS (SELECT doc_id, list_filter(string_split_regex(t, ' +'), lambda w: w <> '' AND NOT list_contains([{_STOP}], w)) AS tokens
        FROM norm),
grams AS (SELECT array_to_string(tokens[i:i + 2], ' ') AS ngram
          FROM tok, LATERAL (SELECT unnest(range(1, len(tokens) - 1)) AS i) r
          WHERE len(tokens) >= 3)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, ngram) AS INTEGER) AS rank, ngram, count(*) AS count
FROM grams GROUP BY ngram ORDER BY count DESC, ngram LIMIT 10"""
