"""Small tables of edge-case rows. All names, texts and malformed lines are synthetic test data."""

import json
import random
from itertools import cycle, product

from tests.support import make_feed

USERS = ["u1", "U1", "u1 ", "-u,2", "", "None", "007", "ü", "￮", "😀", "u3", "u4", "u5"]
BUSINESSES = [
    "b1",
    "B1",
    'b"2',
    "",
    "1e3",
    "é",
    "b3",
    "b4",
    "b5",
    "b6",
    "b7",
    "b8",
    "b9",
]

TEXTS = [
    "The  Food, was GREAT! ",
    " a b",
    "",
    "  ",
    "x\ny\tthe,",
    None,
    "null",
    'a "quoted", back\\slash\r\nline\rend\\',
    "Crème brûlée ОЧЕНЬ 好 👍 é é",
    "food food\x0bfood\fbad",
    "review_id,user_id",
]
DATES = [
    "2020-01-02 03:04:05",
    "2021-06-07",
    "0000-00-00 00:00:00",
    None,
    "",
    "٢٠٢٠-01-01",
]


def _reviews() -> list[dict]:
    rng = random.Random(1)
    stars = [
        1.0,
        2.0,
        3.0,
        4.0,
        5.0,
        5.0,
        4.5,
        1.1,
        3.0,
        4.0,
        None,
        0.0,
        5.5,
        float("nan"),
    ]
    reviews = [
        {
            "review_id": f"r{i}",
            "user_id": rng.choice([*USERS, "stranger", None]),
            "business_id": (
                "b1" if i % 3 == 0 else rng.choice([*BUSINESSES, "gone", None])
            ),
            "stars": rng.choice(stars),
            "useful": rng.choice([0, -1, 2**40, None]),
            "funny": i,
            "text": rng.choice(TEXTS),
            "date": rng.choice(DATES),
        }
        for i in range(120)
    ]
    one_time_user_reviews = [
        {
            "review_id": f"s{i}",
            "user_id": f"n{i}",
            "business_id": f"m{i}" if i % 2 else "b3",
        }
        | {"stars": 2.0}
        for i in range(20)
    ]
    return reviews + one_time_user_reviews + reviews[:10] + reviews[:1] * 30


def _build_profiles() -> list[dict]:
    rng = random.Random(2)
    friend_lists = [
        ", ".join(rng.choices([*USERS, "ghost", "u3,u4"], k=9)) for _ in USERS
    ]
    profiles = [
        {"user_id": user, "name": name, "fans": fans, "friends": friends}
        for user, friends, name, fans in zip(
            USERS,
            friend_lists,
            cycle(["Ann", None, "", " Bo "]),
            cycle([0, 7, None, -3, 7]),
        )
    ]
    return [
        *profiles,
        *profiles[:1] * 25,
        {"user_id": "u3", "name": "Second", "fans": 99, "friends": "u3, u1, "},
        {"user_id": "U1", "name": "Al", "fans": 7, "friends": ""},
        {"user_id": "alone", "friends": "None"},
        {"user_id": "silent"},
    ]


def _build_businesses() -> list[dict]:
    category_lists = [
        "Pizza, Bars",
        "Bars, Bars",
        "Wine Bars",
        "Pizza,Bars",
        None,
        "",
        "bars, Bars, ",
    ]
    locations = [
        ("Elm", "AA"),
        ("Elm", "BB"),
        ("Elm", None),
        ("elm", "AA"),
        (None, "AA"),
        ("", ""),
    ]
    attribute_maps = [None, {}, {"wifi": "u'free'", "parking": ""}]
    businesses = [
        {
            "business_id": business_id,
            "name": business_id or None,
            "categories": categories,
            "attributes": attributes,
        }
        | {"city": city, "state": state, "is_open": is_open, "latitude": 1.0}
        for business_id, categories, (city, state), attributes, is_open in zip(
            BUSINESSES,
            cycle(category_lists),
            cycle(locations),
            cycle(attribute_maps),
            cycle([1, 0, None, 2]),
        )
    ]
    shared_fields = {"categories": "Bars", "city": "Elm", "state": "AA", "is_open": 1}
    restaurants = [
        {
            "business_id": f"e{i}",
            "categories": categories,
            "city": "Varnholt",
            "state": state,
        }
        for i, (categories, state) in enumerate(
            product(
                ["Restaurants, Restaurants, ", "Pop-Up Restaurants"], ["QV", "XR", None]
            )
        )
    ]
    return (
        businesses
        + restaurants
        + [{"business_id": f"m{i}", **shared_fields} for i in range(25)]
    )


def _build_feed() -> list[dict]:
    def make_review(review_id: object, date: str | None, **overrides: object) -> dict:
        defaults = {
            "review_id": review_id,
            "user_id": "u1",
            "business_id": "b1",
            "stars": 4,
        }
        return defaults | {"date": date} | overrides

    noon = "2024-01-01 12:00:00"
    return make_feed(
        [
            *[make_review("f1", noon, text="é\n", useful=1)] * 25,
            make_review("f1", noon, business_id="b3", stars=1.1),
            make_review("f1", "2023-12-31 23:59:59", stars=5),
            make_review(
                "f2", None, user_id="newcomer", useful=2.0, funny="3", cool=2**70
            ),
            make_review(
                "f3", "2024-02-30 00:00:00", business_id="opened", user_id="newcomer"
            ),
            make_review("f4", "2024-01-01 24:00:00", client={"app": "phone"}, tags=[1]),
            make_review("f5", "0000-01-01 00:00:00", user_id=""),
            make_review(6, "1500-01-01 00:00:00", user_id=True),
            *[
                make_review(f"r{i}", DATES[i % len(DATES)], stars=2.5)
                for i in range(20)
            ],
            *[
                make_review("f7", noon, stars=stars)
                for stars in ("5", None, 0, 5.01, [4], True)
            ],
            make_review(None, noon),
            {"Review_ID": "f8", "user_id": "u1", "business_id": "b1", "stars": 3},
            f" \t{json.dumps(make_review('f9', noon))} ",
            f"{json.dumps(make_review('f10', noon))} trailing",
            json.dumps([make_review("f11", noon)]),
            json.dumps(make_review("f12", noon))[:-1],
            *["", " \t", "{}", "[]", "null", "7", "upstream timed out"],
        ]
    )


def _build_requests() -> tuple[list[dict], list[dict]]:
    rng = random.Random(3)
    search_requests = [
        {
            "request_id": i,
            "user_id": rng.choice([*USERS, None, "nobody"]),
            "category": rng.choice(["Bars"] * 6 + ["bars", "Pizza", "", None]),
            "city": rng.choice(["Elm"] * 6 + ["elm", "Elm ", "", None]),
            "state": rng.choice(["AA", "AA", None, None, "BB", ""]),
        }
        for i in range(150)
    ]
    users = ["u1", "u1", " u1", None, "nobody", "", "😀"]
    recommendation_requests = [
        {"request_id": i, "user_id": user} for i, user in enumerate(users)
    ]
    return (
        search_requests + search_requests[:9],
        recommendation_requests + recommendation_requests[2:5],
    )


def _build_embeddings() -> list[dict]:
    rng = random.Random(4)
    vectors = [[float(rng.randint(-2, 2)) for _ in range(64)] for _ in range(30)]
    invalid_vectors = [
        None,
        [],
        [1.0] * 63,
        *([1.0] * 63 + [x] for x in (None, float("nan"), float("inf"))),
    ]
    all_vectors = vectors + vectors[:6] + [[0.0] * 64] * 2 + invalid_vectors
    return [
        {"vec_id": i - 5, "embedding": vector} for i, vector in enumerate(all_vectors)
    ]


_SAVED_LINES = [
    "[12,WrappedArray([3,0.91], [7,5.0E-4])]",
    " \t[007,WrappedArray([1,-2], [1,-2])]\t",
    "[4,WrappedArray()]",
    "[4,null]",
    "[5,WrappedArray([3,0.91], [7,0.",
    "[5,WrappedArray([3,0.91],[7,0.5])]",
    "[1234567890123456789,WrappedArray([3,0.91])]",
    "[5,WrappedArray([3,NaN])]",
    "[6,WrappedArray([3,0.5])]\n",
    "\x01[ (()) WrappedWrappedArrayArray ([]) WrappedArray] ",
    "",
]
_SEARCHES, _ASKS = _build_requests()

EDGE_CASE_TABLES = {
    "businesses": _build_businesses(),
    "reviews": _reviews(),
    "user_profiles": _build_profiles(),
    "tips": [{"business_id": "b1"}] * 2
    + [{"business_id": "b1", "user_id": "x", "text": ""}, {}],
    "photos": [
        {"photo_id": "p1", "business_id": "b1", "label": "food"},
        {"photo_id": "p1", "business_id": "b1", "label": "menu"},
        {"photo_id": "p1", "business_id": "b3"},
        {"photo_id": "p2"},
    ],
    "checkins": [
        {
            "business_id": "b1",
            "date": "2020-01-01 00:00:00, 2020-01-01 00:00:00, , 2020-0",
        },
        {"business_id": "b1", "date": "2020-0,  2020-0"},
        {"business_id": "b3", "date": ""},
        {"business_id": "gone"},
    ],
    "review_feed": _build_feed(),
    "saved_lists": [
        {"line_id": i, "folder": ("users", "businesses")[i % 2], "line": line}
        for i, line in enumerate(_SAVED_LINES * 2)
    ],
    "search_requests": _SEARCHES,
    "recommendation_requests": _ASKS,
    "stop_words": [{"word": word} for word in ("the", "a", "was", "it's")],
    "embeddings": _build_embeddings(),
}
