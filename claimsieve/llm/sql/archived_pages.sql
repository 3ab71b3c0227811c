-- What the archives hold: large payloads once, under the largest page id, and revisits of them.
WITH payloads AS (
    SELECT
        page_id,
        url,
        strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest,
        if(payload_bytes >= 1000, max(page_id) OVER (PARTITION BY html), page_id) AS original
    FROM pages
)
SELECT
    page_id,
    payload_bytes,
    payload_digest,
    if(original = page_id, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to,
    url
FROM payloads
