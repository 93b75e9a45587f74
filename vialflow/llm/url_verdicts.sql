WITH url_rule (host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
),
address AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT a.*, winner.rule, coalesce(winner.verdict, 'allow') AS verdict
FROM address a LEFT JOIN LATERAL (
    SELECT r.host || r.path AS rule, r.verdict FROM url_rule r
    WHERE ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
    ORDER BY length(r.host || r.path) DESC LIMIT 1
) winner ON true
