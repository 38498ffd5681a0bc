SELECT post_id, count(*) AS num_edits, count(DISTINCT revision_guid) AS num_revisions,
       count(DISTINCT user_id) AS num_editors,
       if(owner_user_id IS NULL, NULL, count(*) FILTER (user_id <> owner_user_id))
           AS edits_by_others,
       min(h.creation_date) AS first_edit
FROM posthistory h LEFT JOIN posts p ON p.id = post_id
WHERE post_history_type_id IN (4, 5, 6) AND post_id IS NOT NULL
GROUP BY post_id, owner_user_id
