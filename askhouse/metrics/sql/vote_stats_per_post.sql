SELECT post_id, upvotes, downvotes, total_votes FROM vote_counts
