SELECT id AS question_id, position::INT AS position, tag FROM tag_uses
