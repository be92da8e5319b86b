-- Word counts over the fifty top keyword values of 2022-2024, English stop words removed.
WITH t AS (SELECT keywords, (CASE WHEN regexp_full_match(pub_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}') THEN try_strptime(pub_date, '%Y-%m-%dT%H:%M:%S%z') END) AT TIME ZONE 'UTC' AS ts FROM articles),
k AS (SELECT unnest(keywords).value AS keyword FROM t WHERE ts >= TIMESTAMP '2022-01-01 00:00:00' AND ts < TIMESTAMP '2025-01-01 00:00:00'),
best AS (SELECT keyword FROM k WHERE keyword IS NOT NULL GROUP BY keyword ORDER BY count(*) DESC, keyword LIMIT 50),
w AS (SELECT lower(unnest(regexp_extract_all(keyword, '[\p{L}\p{N}]+'))) AS term FROM best)
SELECT term, count(*) AS n FROM w
WHERE term NOT IN ('i','me','my','myself','we','our','ours','ourselves','you','your','yours','yourself',
  'yourselves','he','him','his','himself','she','her','hers','herself','it','its','itself','they','them',
  'their','theirs','themselves','what','which','who','whom','this','that','these','those','am','is','are',
  'was','were','be','been','being','have','has','had','having','do','does','did','doing','a','an','the',
  'and','but','if','or','because','as','until','while','of','at','by','for','with','about','against',
  'between','into','through','during','before','after','above','below','to','from','up','down','in','out',
  'on','off','over','under','again','further','then','once','here','there','when','where','why','how',
  'all','any','both','each','few','more','most','other','some','such','no','nor','not','only','own','same',
  'so','than','too','very','s','t','can','will','just','don','should','now','d','ll','m','o','re','ve','y',
  'ain','aren','couldn','didn','doesn','hadn','hasn','haven','isn','ma','mightn','mustn','needn','shan',
  'shouldn','wasn','weren','won','wouldn')
GROUP BY term ORDER BY n DESC, term LIMIT 50
