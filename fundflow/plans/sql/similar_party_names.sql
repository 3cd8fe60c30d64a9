-- Pairs of names one character apart: the shared start and the shared end leave one character at most.
WITH every AS (
  SELECT BenefName AS raw FROM cheques UNION ALL SELECT SenderName FROM ach_credits UNION ALL SELECT OrderOfName FROM rtgs_messages
), cleaned AS (
  SELECT trim(regexp_replace(translate(raw, 'يك', 'یک'),
    '[\x{200C}\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ') AS name
  FROM every
), names AS (
  SELECT name, length(name) AS len, count(*) AS n FROM cleaned WHERE name <> '' GROUP BY name
), pairs AS (
  SELECT a.name, b.name AS "similar", a.n AS name_rows, b.n AS similar_rows, a.len AS la, b.len AS lb,
    coalesce(list_min(list_filter(range(1, least(a.len, b.len) + 1), lambda i: substr(a.name, i, 1) <> substr(b.name, i, 1))), least(a.len, b.len) + 1) AS place
  FROM names a JOIN names b ON a.name < b.name AND abs(a.len - b.len) <= 1
)
SELECT name, "similar", name_rows, similar_rows FROM pairs
WHERE substr(name, place + CAST(la >= lb AS INT)) = substr("similar", place + CAST(lb >= la AS INT))
