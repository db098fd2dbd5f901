"""Rows appended to the sample tables to cover edge cases missing from the samples.

All data is synthetic, including the malformed IDs, JSON and CSV. Columns omitted from a row
are null.
"""

import datetime
import json
import math

from tests.helpers import at, make_uuid

BASE_ID = 10**12
HOT_KEY_ID = "ABCDEF00-0000-0000-0000-00000000000F"
SPARE_ID = "abcdef00-0000-0000-0000-000000000003"


def _add_row_ids(id_column, rows):
    return [{id_column: BASE_ID + n, **row} for n, row in enumerate(rows)]


def _make_article(**overrides):
    return {"id_col": HOT_KEY_ID, "embedding": [1.0], **overrides}


ARTICLES = _add_row_ids(
    "row_id",
    [
        {},
        _make_article(title="undated"),
        _make_article(
            title="tied", updated_at=at(0), is_public=True, word_count=-(2**31)
        ),
        _make_article(title="tied too", updated_at=at(0), price=-0.0, keywords=[None]),
        _make_article(title="too long", updated_at=at(9), word_count=2**31),
        _make_article(title="no vector", updated_at=at(9), embedding=None),
        _make_article(
            id_col=HOT_KEY_ID.lower(), tenant_name="", content="", embedding=[]
        ),
        _make_article(
            id_col=make_uuid(1),
            title=None,
            content="x",
            embedding=[-0.0, math.nan, None],
        ),
        _make_article(
            id_col=make_uuid(1),
            title="x",
            content=None,
            embedding=[-0.0, math.nan, None],
        ),
        _make_article(
            id_col=make_uuid(2),
            tenant_name=" ",
            published_on=datetime.date(1, 1, 1),
            price=-math.inf,
        ),
        _make_article(
            id_col=make_uuid(3),
            title='"\\\n\0😀',
            review_dates=[datetime.date(1582, 10, 10), None],
        ),
        _make_article(id_col=f"{{{HOT_KEY_ID}}}"),
        _make_article(id_col=f"urn:uuid:{SPARE_ID}\n", updated_at=at(1)),
        _make_article(id_col=SPARE_ID.upper().replace("-", "")),
    ],
)
ARTICLES += ARTICLES[-3:]

PASSAGES = _add_row_ids(
    "row_id",
    [
        {},
        {
            "title_vector": [],
            "body_vector": [1e-300, -0.0, None],
            "token_vectors": [],
            "patch_vectors": [[]],
        },
        {
            "title_vector": [0.0, None],
            "body_vector": [],
            "token_vectors": [[1.0], None],
            "patch_vectors": [],
        },
    ],
)

PLACES = _add_row_ids(
    "row_id",
    [
        {},
        {"geo": {}, "geo_json": "{}", "phone_json": "{}", "photo": b"", "details": {}},
        {
            "geo": {"latitude": math.nan},
            "geo_json": "{} {}",
            "phone_json": "null",
            "photo": b"\xff" * 57,
        },
        {
            "geo_json": "\t\r\n",
            "phone_json": '{"":null,"a.b":[1],"A":" 1","a":1e2}',
            "photo_base64": "?",
        },
        {
            "geo_json": '{"Latitude":1,"longitude":true}',
            "details": {"note": "", "inspections": []},
        },
        {
            "geo_json": '{"latitude":-0.0,"longitude":0.1234567890123456789}',
            "details": {
                "inspections": [None, {}, {"readings": [None, math.inf], "remark": {}}]
            },
        },
    ],
)

_CSV_FIELDS = ["", *"abcdefghi", "", "", "", *"jklm"]
MOVIE_LINES = [
    {"file_id": BASE_ID, "line_no": n, "line_text": text}
    for n, text in enumerate(
        [
            ",".join(_CSV_FIELDS),
            ",".join(f'"{field}"' for field in _CSV_FIELDS),
            ",".join(["-0", "\\", '"É, ""Ж"""', *_CSV_FIELDS[3:]]),
            ",".join(["+1", *_CSV_FIELDS[1:]]),
            ",".join([*_CSV_FIELDS[:-1], 'a"']),
            "," * 17,
            " ",
        ],
        1,
    )
]

JSON_FILES = _add_row_ids(
    "file_id",
    [
        {"folder_name": folder, "file_text": text}
        for folder in ("books", "authors", "other")
        for text in [
            "{}",
            "[{}, 1]",
            "[[]]",
            "null",
            '[{"title": 5, "genre": 5, "author": "x", "authors": {"age": 1}}]',
            '{"author": {"name": {}, "age": 1.0}, "authors": [1, {}, {"isAlive": 1, "age": -1}]}',
            '{"TITLE": "t", "author": {"AGE": 1, "name": '
            '[{"firstname": {"É": null}}, {"lastName": 1}]}}',
        ]
    ],
)


def _make_messages(topic, *values):
    return [
        {
            "topic": topic,
            "shard_no": BASE_ID,
            "offset_no": 2**17 - 3 + n,
            "sent_at": at(-n // 2),
            "msg_key": ["", "", None][n % 3],
            "msg_value": (
                json.dumps(value).encode() if isinstance(value, dict) else value
            ),
        }
        for n, value in enumerate(values)
    ]


TOPIC_MESSAGES = [
    *_make_messages("stray", None, None, b"", b"", {"id_column": HOT_KEY_ID}),
    *_make_messages(
        "bulletins",
        b"{} x",
        b" ",
        {"title": 1, "keywords": ["a", 1], "views": 1.0, "score": -0.0},
    ),
    *_make_messages(
        "games",
        {"id_column": 5},
        {"id_column": HOT_KEY_ID, "is_live": 1},
        {"id_column": HOT_KEY_ID, "plays": {}},
    ),
    *_make_messages(
        "people",
        {
            "id_column": HOT_KEY_ID,
            "address": {},
            "phoneNumbers": [None, 1, {}, {"number": 1, "country": "x"}],
        },
        {
            "id_column": make_uuid(1),
            "address": [],
            "phoneNumbers": {},
            "isAlive": 2**70,
        },
    ),
    *_make_messages(
        "vectors",
        {"id_column": HOT_KEY_ID, "embedding": [1, "2"]},
        {"id_column": HOT_KEY_ID, "embedding": [None, 1, -0.0]},
        {"id_column": make_uuid(2), "embedding": []},
        {"id_column": make_uuid(3), "embedding": [True]},
    ),
]

SEND_LOG = [
    {
        "run_id": BASE_ID + run,
        "task_no": 0,
        "batch_no": 1,
        "attempt_no": attempt,
        "class_name": class_name,
        "tenant_name": tenant,
        "object_id": object_id,
        "outcome": outcome,
        "logged_at": at(30),
    }
    for run, attempt, class_name, tenant, object_id, outcome in [
        (0, 1, "Article", None, HOT_KEY_ID, "OK"),
        (0, 4, "Article", None, HOT_KEY_ID, "request_error"),
        (0, 4, "Article", None, HOT_KEY_ID, "request_error"),
        (1, 3, "Article", "", HOT_KEY_ID, "ok"),
        (2, 2, "Game", None, make_uuid(1), "ok"),
        (3, 3, "Game", None, make_uuid(1), "object_error"),
    ]
]

STORED_OBJECTS = [
    {
        "class_name": class_name,
        "tenant_name": tenant,
        "object_id": object_id,
        "properties_json": properties_json,
        "stored_vector": vector,
        "stored_at": datetime.datetime(2999, 1, 1),
    }
    for class_name, tenant, object_id, properties_json, vector in [
        (
            "Article",
            None,
            HOT_KEY_ID,
            '{"word_count": 0, "content": "", "title": "tied too"}',
            [1.5],
        ),
        (
            "Article",
            "",
            HOT_KEY_ID.lower(),
            '{"title":"","content":"","word_count":0}',
            [],
        ),
        (
            "Article",
            None,
            make_uuid(1),
            '{"title":"x","content":"","word_count":0}',
            [0.0, math.nan, None],
        ),
        (
            "Article",
            "only stored",
            "not an id",
            '{"title":1,"word_count":2147483648}',
            [1.0],
        ),
        ("Article", None, make_uuid(9), "[]", [1.0]),
        ("article", None, make_uuid(9), "{}", [1.0]),
        ("Game", None, HOT_KEY_ID, "{}", None),
        ("Game", None, "not an id", '{"scores":[null],"is_live":"yes"}', None),
        ("Game", "", HOT_KEY_ID, "{}", None),
        ("Bulletin", None, "é", '{"score": 1, "views": "x"}', None),
        ("Bulletin", None, "z", '{"score":1.0}', None),
        ("Bulletin", "", "y", '{"score":1.0}', None),
        ("Bulletin", None, "w", '{"score":-0.0e0}', None),
        ("Bulletin", None, "v", '{"score":0}', None),
        ("Bulletin", None, "u", "broken", None),
        ("Bulletin", None, "t", "broken", None),
    ]
]

CLASS_PROPERTIES = _add_row_ids(
    "property_id",
    [
        {
            "class_name": "Game",
            "ordinal_no": 0,
            "property_name": "plays",
            "data_types": ["int"],
        },
        {
            "class_name": "Game",
            "ordinal_no": 0,
            "property_name": "clock",
            "data_types": [],
        },
        {
            "class_name": "Odd",
            "ordinal_no": 0,
            "property_name": "empty",
            "data_types": ["object[]"],
        },
        {
            "class_name": "Odd",
            "ordinal_no": 0,
            "property_name": "x",
            "data_types": ["int"],
            "parent_id": -1,
        },
    ],
)

EDGE_CASE_ROWS = {
    "articles": ARTICLES,
    "passages": PASSAGES,
    "places": PLACES,
    "movie_lines": MOVIE_LINES,
    "json_files": JSON_FILES,
    "topic_messages": TOPIC_MESSAGES,
    "send_log": SEND_LOG,
    "stored_objects": STORED_OBJECTS,
    "class_properties": CLASS_PROPERTIES,
    "orders": _add_row_ids(
        "o_orderkey", [{}, {"o_custkey": BASE_ID, "o_orderdate": at(30)}]
    ),
    "customer": [{"c_custkey": BASE_ID}],
    "lineitem": [
        {
            "l_orderkey": BASE_ID + order_offset,
            "l_linenumber": line_number,
            "l_quantity": quantity,
        }
        for order_offset in (0, 7)
        for line_number, quantity in [
            (1, math.nan),
            (1, 2.0),
            (1, None),
            (None, None),
            (None, None),
        ]
    ],
    "documents": _add_row_ids(
        "doc_id", [{}, {"n_chars": 2**31}, {"text": "no vector"}]
    ),
    "embeddings": _add_row_ids("vec_id", [{"embedding": []}, {"embedding": [1.0]}, {}]),
    "labels": [{"doc_id": BASE_ID}],
}
