"""Table names, audit columns and type codes for the site's data model."""

from typing import NamedTuple

YEARLY_TABLES = ("posts", "votes", "comments", "posthistory")
STATIC_TABLES = ("users", "badges", "postlinks")
TABLES = YEARLY_TABLES + STATIC_TABLES

# Audit column recording when a key was first inserted.
LOAD_DATE = "load_date"

# posts.post_type_id
QUESTION = 1
ANSWER = 2

# votes.vote_type_id
UPVOTE = 2
DOWNVOTE = 3
DELETION = 10

# posthistory.post_history_type_id
FIRST_TITLE = 1
FIRST_BODY = 2
FIRST_TAGS = 3
EDITED_TITLE = 4
EDITED_BODY = 5
EDITED_TAGS = 6
CLOSED = 10
REOPENED = 11

# postlinks.link_type_id
DUPLICATE = 3


class Dataset(NamedTuple):
    """The unit of bronze ingestion and overwrite: a table, or one year of a yearly table."""

    table: str
    year: int | None = None

    @property
    def folder(self) -> str:
        return self.table if self.year is None else f"{self.table}_{self.year}"
