"""Explicit table schemas, which avoid a schema inference pass on every read."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_WHOLE = LongType()
_REAL = DoubleType()
_TIME = TimestampNTZType()


def _record(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of the schema with the given nullable fields appended."""
    return StructType(schema.fields + _record(**fields).fields)


SCHEMAS = {
    "businesses": _record(
        business_id=_TEXT,
        name=_TEXT,
        address=_TEXT,
        city=_TEXT,
        state=_TEXT,
        postal_code=_TEXT,
        latitude=_REAL,
        longitude=_REAL,
        is_open=_WHOLE,
        attributes=_record(
            accepts_cards=_TEXT,
            good_for_kids=_TEXT,
            noise_level=_TEXT,
            parking=_TEXT,
            price_range=_TEXT,
            wifi=_TEXT,
        ),
        categories=_TEXT,
    ),
    "reviews": _record(
        review_id=_TEXT,
        user_id=_TEXT,
        business_id=_TEXT,
        stars=_REAL,
        useful=_WHOLE,
        funny=_WHOLE,
        cool=_WHOLE,
        text=_TEXT,
        date=_TEXT,
    ),
    "user_profiles": _record(
        user_id=_TEXT,
        name=_TEXT,
        fans=_WHOLE,
        friends=_TEXT,
        useful=_WHOLE,
        compliment_cool=_WHOLE,
        compliment_note=_WHOLE,
        elite=_TEXT,
        member_since=_TEXT,
    ),
    "tips": _record(
        user_id=_TEXT,
        business_id=_TEXT,
        text=_TEXT,
        date=_TEXT,
        compliment_count=_WHOLE,
    ),
    "photos": _record(photo_id=_TEXT, business_id=_TEXT, caption=_TEXT, label=_TEXT),
    "checkins": _record(business_id=_TEXT, date=_TEXT),
    "review_feed": _record(line_id=_WHOLE, received_at=_TIME, line=_TEXT),
    "saved_lists": _record(line_id=_WHOLE, folder=_TEXT, line=_TEXT),
    "search_requests": _record(
        request_id=_WHOLE,
        requested_at=_TIME,
        user_id=_TEXT,
        category=_TEXT,
        city=_TEXT,
        state=_TEXT,
    ),
    "recommendation_requests": _record(
        request_id=_WHOLE, requested_at=_TIME, user_id=_TEXT
    ),
    "stop_words": _record(word=_TEXT),
    "embeddings": _record(vec_id=_WHOLE, embedding=ArrayType(FloatType())),
}

# Entities included in the site's data dump.
DUMP_ENTITIES = ("businesses", "reviews", "user_profiles", "tips", "photos", "checkins")

REVIEW_COLUMNS = tuple(SCHEMAS["reviews"].names)
