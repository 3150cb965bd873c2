"""Reference SQL (DuckDB dialect) stating what the corpus text jobs return."""

# Word-boundary tokens: word runs, an all-punctuation line, punctuation runs at
# the line ends and between words (white space around them removed).
_W = r"[\p{L}\p{Nd}_]"
_N = r"[^\p{L}\p{Nd}_]"
_P = r"[^\p{L}\p{Nd}_\t\n\x0B\f\r ]"
_BOUNDARY = f"'{_W}+|^{_N}+$|^{_N}*{_P}|{_P}{_N}*$|{_P}(?:{_N}*{_P})?'"

_ALNUM_TOKENS = "(SELECT book, lower(unnest(regexp_extract_all(text, '[A-Za-z0-9]+'))) AS token FROM book_lines)"
_BOUNDARY_TOKENS = f"(SELECT book, unnest(regexp_extract_all(text, {_BOUNDARY})) AS token FROM book_lines)"

_LEXICON = """(SELECT entry AS word, CASE WHEN bool_or(list = 'negative') THEN 'neg' ELSE 'pos' END AS polarity
  FROM opinion_words GROUP BY entry)"""

_POS_ENTRIES = """(SELECT word, arg_max(tags, line_no) AS tags FROM (
   SELECT line_no, p[1] AS word, p[2] AS tags
   FROM (SELECT line_no, string_split(regexp_replace(line, '@+$', ''), '@') AS p FROM pos_lexicon)
   WHERE len(p) >= 2) GROUP BY word)"""

_POS_CLASS = """CASE WHEN left(tags, 1) IN ('N', 'p', 'h') THEN 'noun'
  WHEN left(tags, 1) IN ('V', 't', 'i') THEN 'verb' WHEN left(tags, 1) = 'A' THEN 'adjective'
  WHEN left(tags, 1) = 'v' THEN 'adverb' WHEN left(tags, 1) = 'C' THEN 'conjunction'
  WHEN left(tags, 1) = 'r' THEN 'pronoun' WHEN left(tags, 1) = 'P' THEN 'preposition'
  WHEN left(tags, 1) = '!' THEN 'interjection' ELSE 'others' END"""

WORD_COUNT_ALNUM_SQL = f"""
SELECT token AS word, count(*) AS n FROM {_ALNUM_TOKENS} GROUP BY token ORDER BY n DESC, word"""

WORD_COUNT_LETTERS_SQL = """
SELECT w AS word, count(*) AS n FROM (
  SELECT unnest(string_split_regex(lower(regexp_replace(text, '[^A-Za-z \\t\\n\\r\\f\\x0B]', '', 'g')),
                                   '[ \\t\\n\\r\\f\\x0B]+')) AS w FROM book_lines)
WHERE w <> '' GROUP BY w ORDER BY n DESC, word"""

SENTIMENT_LEXICON_SQL = f"SELECT * FROM {_LEXICON}"

SENTIMENT_TOTALS_SQL = f"""
WITH m AS (SELECT l.polarity FROM {_BOUNDARY_TOKENS} t JOIN {_LEXICON} l ON lower(t.token) = l.word)
SELECT 'pos' AS polarity, count(*) FILTER (WHERE polarity = 'pos') AS n FROM m
UNION ALL SELECT 'neg', count(*) FILTER (WHERE polarity = 'neg') FROM m"""

SENTIMENT_BY_BOOK_SQL = f"""
WITH books AS (SELECT DISTINCT book FROM book_lines),
m AS (SELECT t.book, l.polarity FROM {_BOUNDARY_TOKENS} t LEFT JOIN {_LEXICON} l ON lower(t.token) = l.word)
SELECT b.book, count(m.polarity) FILTER (WHERE m.polarity = 'pos') AS pos,
       count(m.polarity) FILTER (WHERE m.polarity = 'neg') AS neg, count(m.book) AS n_tokens
FROM books b LEFT JOIN m ON b.book = m.book GROUP BY b.book"""

SENTIMENT_WORD_COUNTS_SQL = f"""
SELECT l.word, l.polarity, count(*) AS n FROM {_BOUNDARY_TOKENS} t JOIN {_LEXICON} l ON lower(t.token) = l.word
GROUP BY l.word, l.polarity"""

POS_LEXICON_ENTRIES_SQL = f"SELECT word, tags, {_POS_CLASS} AS pos FROM {_POS_ENTRIES}"

_TAGGED = f"""(SELECT t.token, length(t.token) AS len, coalesce(e.pos, 'others') AS pos
  FROM {_BOUNDARY_TOKENS} t LEFT JOIN (SELECT word, {_POS_CLASS} AS pos FROM {_POS_ENTRIES}) e
  ON t.token = e.word WHERE length(t.token) >= 5)"""

POS_LENGTH_PROFILE_SQL = f"""
SELECT CAST(len AS INTEGER) AS length, count(*) AS n_words,
  count(*) FILTER (WHERE pos = 'noun') AS noun, count(*) FILTER (WHERE pos = 'verb') AS verb,
  count(*) FILTER (WHERE pos = 'adjective') AS adjective, count(*) FILTER (WHERE pos = 'adverb') AS adverb,
  count(*) FILTER (WHERE pos = 'conjunction') AS conjunction, count(*) FILTER (WHERE pos = 'pronoun') AS pronoun,
  count(*) FILTER (WHERE pos = 'preposition') AS preposition,
  count(*) FILTER (WHERE pos = 'interjection') AS interjection, count(*) FILTER (WHERE pos = 'others') AS others,
  count(*) FILTER (WHERE token = reverse(token)) AS n_palindromes
FROM {_TAGGED} GROUP BY len"""

PALINDROME_COUNTS_SQL = f"""
SELECT token, CAST(length(token) AS INTEGER) AS length, count(*) AS n FROM {_BOUNDARY_TOKENS}
WHERE length(token) >= 5 AND token = reverse(token) GROUP BY token"""

UNTAGGED_LONG_WORDS_SQL = f"""
SELECT token, count(*) AS n FROM {_BOUNDARY_TOKENS} t
WHERE length(token) >= 5 AND NOT EXISTS (SELECT 1 FROM {_POS_ENTRIES} e WHERE e.word = t.token)
GROUP BY token"""

TOP_WORDS_PER_BOOK_SQL = f"""
SELECT book, CAST(rank AS INTEGER) AS rank, word, n FROM (
  SELECT book, token AS word, count(*) AS n,
         row_number() OVER (PARTITION BY book ORDER BY count(*) DESC, token) AS rank
  FROM {_ALNUM_TOKENS} GROUP BY book, token) WHERE rank <= 10"""

BOOK_LINE_STATS_SQL = f"""
WITH l AS (SELECT book, count(*) AS n_lines,
                  count(*) FILTER (WHERE regexp_full_match(text, '[\\t\\n\\x0B\\f\\r ]*')) AS n_blank,
                  CAST(sum(length(text)) AS BIGINT) AS n_chars, max(line_no) AS max_line_no
           FROM book_lines GROUP BY book),
t AS (SELECT book, count(*) AS n_tokens, count(DISTINCT token) AS n_distinct FROM {_ALNUM_TOKENS} GROUP BY book)
SELECT l.book, n_lines, n_blank, n_chars, coalesce(n_tokens, 0) AS n_tokens,
       coalesce(n_distinct, 0) AS n_distinct, max_line_no
FROM l LEFT JOIN t ON l.book = t.book"""

APPROX_FREQUENT_WORDS_SQL = f"""
WITH c AS (SELECT token AS word, count(*) AS n FROM {_ALNUM_TOKENS} GROUP BY token)
SELECT word, n AS n_approx FROM c WHERE n >= (SELECT sum(n) FROM c) * 0.001"""

WORD_COUNT_STREAM_SQL = f"SELECT token AS word, count(*) AS n FROM {_ALNUM_TOKENS} GROUP BY token"

SENTIMENT_STREAM_SQL = SENTIMENT_TOTALS_SQL
