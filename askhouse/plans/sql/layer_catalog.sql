SELECT 'silver' AS layer, 'posts' AS table_name,
       'accepted_answer_id,body,closed_date,content_license,creation_date,exported_at,id,'
       || 'last_edit_date,last_editor_user_id,load_date,owner_user_id,parent_id,post_type_id,'
       || 'score,tags,title,view_count,year' AS column_names,
       count(*) AS num_rows
FROM posts
UNION ALL SELECT 'silver', 'votes',
    'bounty_amount,creation_date,exported_at,id,load_date,post_id,user_id,vote_type_id,year',
    count(*) FROM votes
UNION ALL SELECT 'silver', 'comments',
    'creation_date,exported_at,id,load_date,post_id,score,text,user_display_name,user_id,year',
    count(*) FROM comments
UNION ALL SELECT 'silver', 'posthistory',
    'content_license,creation_date,edit_comment,exported_at,id,load_date,post_history_type_id,'
    || 'post_id,revision_guid,text,user_id,year', count(*) FROM posthistory
UNION ALL SELECT 'silver', 'users',
    'about_me,creation_date,display_name,exported_at,id,last_access_date,load_date,location,'
    || 'profile_views,reputation,website_url', count(*) FROM users
UNION ALL SELECT 'silver', 'badges',
    'award_date,badge_class,exported_at,id,load_date,name,tag_based,user_id', count(*) FROM badges
UNION ALL SELECT 'silver', 'postlinks',
    'creation_date,exported_at,id,link_type_id,load_date,post_id,related_post_id',
    count(*) FROM postlinks
UNION ALL SELECT 'gold', 'vote_stats_per_post',
    'downvotes,load_date,post_id,total_votes,upvotes', count(*) FROM vote_counts
UNION ALL SELECT 'gold', 'badges_summary', 'load_date,name,num_badges,user_id',
    count(DISTINCT (user_id, name)) FROM badges WHERE user_id IS NOT NULL AND name IS NOT NULL
