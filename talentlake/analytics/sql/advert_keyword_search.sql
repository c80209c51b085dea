-- uses: latest_adverts
WITH texts AS (
    SELECT advert_id, search_country,
           regexp_extract_all(lower(concat_ws(' ', job_title, description)), '[\p{L}0-9+#]+') AS words
    FROM latest_adverts
), terms AS (
    SELECT phrase, unnest(string_split(phrase, ' ')) AS word
    FROM unnest([
        'data engineer', 'data analyst', 'data scientist', 'software engineer', 'backend developer',
        'python developer', 'machine learning engineer'
    ]) AS phrases(phrase)
), uses AS (
    SELECT advert_id, search_country, word, size, count(*) AS f, count(*) OVER (PARTITION BY word) AS n
    FROM (SELECT advert_id, search_country, len(words) AS size, unnest(words) AS word FROM texts)
    GROUP BY advert_id, search_country, word, size
)
SELECT phrase AS search_query, advert_id, search_country,
       sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * size / mean))) AS relevance,
       EXISTS (FROM job_adverts AS found WHERE found.id = advert_id AND found.search_query = phrase) AS found_by_board
FROM uses JOIN terms USING (word), (SELECT count(*) AS total, avg(len(words)) AS mean FROM texts)
GROUP BY phrase, advert_id, search_country
HAVING count(*) = len(string_split(phrase, ' '))
