"""Generate a small export archive with a high rate of edge cases.

All content is synthetic test data, including the malformed text and bytes.
"""

from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

POST_IDS = [0, -7, 2**62, *range(1, 130)]
USER_IDS = [0, -1, 2**40, *range(1, 18)]

# Use few distinct timestamps so ties are common. They cover load boundaries and DST transitions.
TIMES = [
    datetime(2019, 12, 31, 23, 59, 59, 999999),
    datetime(2020, 3, 8, 1, 45),
    datetime(2020, 3, 8, 2, 15),
    datetime(2020, 3, 8, 2, 45, 0, 1),
    datetime(2020, 3, 9, 2, 15),
    datetime(2020, 11, 1, 1, 30),
    datetime(2020, 12, 28),
    datetime(2021, 1, 1),
    datetime(2021, 1, 7, 12),
    datetime(2021, 1, 28),
    datetime(2021, 1, 29),
    datetime(2021, 2, 1),
]
EXPORT_TIMES = [
    datetime(2020, 3, 9),
    datetime(2020, 10, 1),
    datetime(2021, 1, 1) - timedelta(microseconds=1),
    datetime(2021, 1, 1),
    datetime(2021, 1, 4),
    datetime(2021, 7, 1),
    datetime(2021, 10, 1),
    datetime(2022, 3, 31),
]
TAG_LISTS = [
    "<sql><spark>",
    "<spark><sql><sql>",
    "< sql ><SQL><c>",
    "<\tsql><spark\u00a0>",
    "<caf\u00e9><cafe\u0301><\U0001f600><\U0001f600\U0001f600><\uff5a\uff4f>",
    "sql><a>b>",
    "|aa|bb|",
    "<>",
    "",
    "<sql>" + "".join(f"<t{number}>" for number in range(14)),
]
BODIES = [
    "",
    '<p>plain</p> <a href="/local">x</a> <a href="ftp://files.example">y</a>',
    '<a HREF="HTTPS://WWW.One.example/a">x</a><a href="http://www.one.example:80">y</a>',
    'href="http://href="https://two.example href="http://_ href="http\u017f://three.example',
    "<code>" + "long " * 20_000 + 'href="http://end.example</code>',
    "<code>" + "long " * 20_000 + "</code>",
]
REPUTATIONS = [
    b"7",
    b"1,234",
    b"-5",
    b"12.5",
    b"0",
    b"n/a",
    b"",
    b"9" * 20,
    b"0" * 30 + b"42",
    b"9223372036854775807",
    b"9223372036854775808",
    b"\xff1\xe22\x00",
    "\u0663\uff14".encode(),
]
NAMES = ["Helper", "helper", "Helper ", "", "Zo\u00eb"]

ValueGenerator = Callable[[Random], object]


def _one_of(values: list) -> ValueGenerator:
    """Return a skewed sampler: 10% null, 35% the first (hot) value, otherwise a uniform choice."""

    def generate(rng: Random) -> object:
        sample = rng.random()
        return (
            None if sample < 0.1 else values[0] if sample < 0.45 else rng.choice(values)
        )

    return generate


POST = pa.int64(), _one_of([*POST_IDS, 999, 998])
USER = pa.int64(), _one_of([*USER_IDS, 999])
TIME = pa.timestamp("us"), _one_of(TIMES)
NUMBER = pa.int32(), _one_of([1, 0, -3, 2, 2**31 - 1])
NAME = pa.string(), _one_of(NAMES)
TAGS = pa.string(), _one_of(TAG_LISTS)


def _code_column(*values: int) -> tuple[pa.DataType, ValueGenerator]:
    return pa.int32(), _one_of(list(values))


YEAR = pa.int32(), lambda rng: rng.choice([2019, 2020, 2021, 2021])

COLUMNS = {
    "posts": {
        "post_type_id": _code_column(1, 2, 2, 2, 5),
        "parent_id": POST,
        "accepted_answer_id": (pa.int64(), _one_of([None, *[None] * 200, *POST_IDS])),
        "creation_date": TIME,
        "score": NUMBER,
        "view_count": NUMBER,
        "owner_user_id": USER,
        "last_editor_user_id": USER,
        "last_edit_date": TIME,
        "closed_date": TIME,
        "title": (
            pa.string(),
            _one_of(["How to join?", "how to sort in spark", "", "?!"]),
        ),
        "tags": TAGS,
        "body": (pa.string(), _one_of(BODIES)),
        "content_license": NAME,
        "file_year": YEAR,
    },
    "votes": {
        "post_id": POST,
        "vote_type_id": _code_column(2, 3, 3, 5),
        "creation_date": TIME,
        "user_id": USER,
        "bounty_amount": NUMBER,
        "file_year": YEAR,
    },
    "comments": {
        "post_id": POST,
        "score": NUMBER,
        "text": NAME,
        "creation_date": TIME,
        "user_id": USER,
        "user_display_name": NAME,
        "file_year": YEAR,
    },
    "posthistory": {
        "post_history_type_id": _code_column(
            10, 11, 11, 11, 1, 2, 3, 3, 4, 5, 6, 6, 6, 50
        ),
        "post_id": POST,
        "revision_guid": NAME,
        "creation_date": TIME,
        "user_id": USER,
        "text": TAGS,
        "edit_comment": NAME,
        "content_license": NAME,
        "file_year": YEAR,
    },
    "users": {
        "reputation": (pa.binary(), _one_of(REPUTATIONS)),
        "creation_date": TIME,
        "display_name": NAME,
        "last_access_date": TIME,
        "about_me": NAME,
        "website_url": NAME,
        "location": NAME,
        "profile_views": NUMBER,
    },
    "badges": {
        "user_id": USER,
        "name": NAME,
        "award_date": TIME,
        "badge_class": _code_column(1, 2, 3),
        "tag_based": (pa.bool_(), _one_of([False, True])),
    },
    "postlinks": {
        "creation_date": TIME,
        "post_id": POST,
        "related_post_id": POST,
        "link_type_id": _code_column(3, 1),
    },
}
IDS = {
    "posts": POST_IDS,
    "votes": range(1500),
    "comments": range(200),
    "posthistory": range(500),
    "users": [None, *USER_IDS],
    "badges": range(100),
    "postlinks": range(300),
}


def write_edge_case_archive(
    output_dir: Path, seed: int = 1, empty: bool = False
) -> str:
    rng = Random(seed)
    for table, columns in COLUMNS.items():
        rows = []
        for record_id in [] if empty else IDS[table]:
            values = {name: generate(rng) for name, (_, generate) in columns.items()}
            for exported_at in sorted(
                rng.sample(EXPORT_TIMES, rng.choice([1, 1, 2, 6]))
            ):
                updated_column = rng.choice(list(columns))
                values[updated_column] = columns[updated_column][1](rng)
                if table == "posts" and record_id == POST_IDS[0]:
                    values |= {
                        "post_type_id": 1,
                        "tags": TAG_LISTS[0],
                        "owner_user_id": 1,
                    }
                row = {"id": record_id, **values, "exported_at": exported_at}
                rows += [row] * rng.randint(1, 2)
        rng.shuffle(rows)
        fields = [(name, dtype) for name, (dtype, _) in columns.items()]
        schema = pa.schema(
            [("id", pa.int64()), *fields, ("exported_at", pa.timestamp("us"))]
        )
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"raw_{table}.parquet"
        )
    return str(output_dir)
