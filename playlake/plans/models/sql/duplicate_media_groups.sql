WITH RECURSIVE marks AS (
    SELECT media_id, account_id,
           unnest(['title ' || nullif(trim(lower(media_title), ' '), ''),
                   'image ' || nullif(thumbnail_url, '')]) AS mark
    FROM current_library
), reachable(media_id, other_id) AS (
    SELECT media_id, media_id FROM current_library
    UNION
    SELECT reachable.media_id, there.media_id
    FROM reachable
    JOIN marks AS here ON here.media_id = reachable.other_id
    JOIN marks AS there ON there.account_id = here.account_id AND there.mark = here.mark
)
SELECT media_id, account_id, min(other_id) AS group_id, count(*) AS group_size
FROM reachable
JOIN current_library USING (media_id)
GROUP BY media_id, account_id
