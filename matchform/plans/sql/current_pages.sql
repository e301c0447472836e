SELECT url, n_fetches, n_failed, fetch_id, html_bytes
FROM (SELECT url, count(*) AS n_fetches, count(*) - count(html) AS n_failed FROM site_pages GROUP BY url)
LEFT JOIN (
    SELECT url, fetch_id, strlen(html) AS html_bytes
    FROM site_pages
    WHERE html IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
) USING (url)
