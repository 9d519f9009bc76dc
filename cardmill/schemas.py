"""Schema definitions for the records and tables that the library reads and writes."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_BOOLEAN = BooleanType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_STRING = StringType()
_TIMESTAMP = TimestampType()
_VECTOR = ArrayType(FloatType())


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The three product endpoints, in request order.
CARD = "card_api"
INFO = "info_card_json"
CONTENT = "content_v2"
SOURCES = (CARD, INFO, CONTENT)

_PRODUCT_TYPES = {
    "id": _LONG,
    "name": _STRING,
    "brand": _STRING,
    "supplier": _STRING,
    "description": _STRING,
    "price": _LONG,
    "sale_price": _LONG,
    "rating": _DOUBLE,
    "feedbacks": _LONG,
    "category_id": _LONG,
    "category_parent_id": _LONG,
    "root": _LONG,
    "kind_id": _LONG,
}
PRODUCT = _schema(**_PRODUCT_TYPES)
PRODUCT_FIELDS = tuple(_PRODUCT_TYPES)
PRODUCT_ATTRIBUTES = tuple(name for name in _PRODUCT_TYPES if name != "id")

RAW_DATASET = _schema(**_PRODUCT_TYPES, shard=_LONG)
LITE_DATASET = StructType([f for f in RAW_DATASET if f.name not in ("root", "kind_id")])
STATE = _schema(id=_STRING)

_LISTING_FIELD_TYPES = {
    "brand": _STRING,
    "category": _STRING,
    "price": _DOUBLE,
    "rating": _DOUBLE,
    "feedbacks": _LONG,
}
NORMALIZED_PRODUCT = _schema(
    id=_LONG, title=_STRING, description=_STRING, **_LISTING_FIELD_TYPES
)
INDEX_DOC = _schema(
    id=_LONG, text_index=_STRING, **_LISTING_FIELD_TYPES, embedding=_VECTOR
)

# `fatal` marks a request whose transport raised a non-network exception, and `trace_id` is the
# server-assigned response identifier. Both are read as null from logs that lack these columns.
RESPONSES = _schema(
    response_id=_LONG,
    nm_id=_LONG,
    source=_STRING,
    attempt=_INT,
    host=_INT,
    fetched_at=_TIMESTAMP,
    elapsed_ms=_INT,
    status=_INT,
    content_type=_STRING,
    body=_STRING,
    error=_STRING,
    fatal=_BOOLEAN,
    trace_id=_STRING,
)
CATALOG_RESPONSES = _schema(
    response_id=_LONG,
    cat_id=_LONG,
    page=_INT,
    region_rank=_INT,
    fetched_at=_TIMESTAMP,
    status=_INT,
    content_type=_STRING,
    body=_STRING,
)
# The listing crawl log adds request details and whether the crawler paused after an HTTP 429.
LISTING_LOG = StructType(
    [
        *CATALOG_RESPONSES,
        *_schema(
            page_url=_STRING,
            regions=_STRING,
            error=_STRING,
            trace_id=_STRING,
            paused=_BOOLEAN,
        ),
    ]
)
PRODUCT_RECORDS = _schema(
    record_id=_LONG, crawl_id=_LONG, fetched_at=_TIMESTAMP, **_PRODUCT_TYPES
)

LOAD_RUN = _schema(
    run_id=_LONG,
    lines=_LONG,
    blank=_LONG,
    malformed=_LONG,
    rejected=_LONG,
    valid=_LONG,
    appended=_LONG,
    duplicates=_LONG,
    state_ids=_LONG,
)
EXTRACTED_PRODUCT = _schema(nm_id=_LONG, **_PRODUCT_TYPES)
DISCOVERED_ID = _schema(id=_LONG, response_id=_LONG)
CRAWL_HEALTH = _schema(
    window_start=_TIMESTAMP,
    source=_STRING,
    requests=_LONG,
    transport_errors=_LONG,
    rate_limited=_LONG,
    http_errors=_LONG,
    bad_json=_LONG,
    successes=_LONG,
    mean_ms=_DOUBLE,
)
PRICE_WATCH = _schema(
    id=_LONG,
    price=_LONG,
    previous_price=_LONG,
    lowest_price=_LONG,
    last_seen=_TIMESTAMP,
    dropped=_BOOLEAN,
    latest=ArrayType(_schema(fetched_at=_TIMESTAMP, record_id=_LONG, price=_LONG)),
)

TABLES = {
    "id_lines": _schema(line_no=_LONG, line=_STRING),
    "responses": RESPONSES,
    "payloads": _schema(
        payload_id=_LONG, nm_id=_LONG, **dict.fromkeys(SOURCES, _STRING)
    ),
    "feed_lines": _schema(line_id=_LONG, run_id=_LONG, line=_STRING),
    "product_records": PRODUCT_RECORDS,
    "products": RAW_DATASET,
    "loaded_ids": STATE,
    "product_vectors": _schema(id=_LONG, embedding=_VECTOR),
    "catalog_responses": CATALOG_RESPONSES,
    "categories": _schema(pos=_LONG, id=_LONG, name=_STRING, shard=_STRING),
    "category_files": _schema(file_id=_LONG, file_name=_STRING, body=_STRING),
    "category_selectors": _schema(selector_id=_LONG, cat_id=_LONG, name=_STRING),
    "extended_feed_lines": _schema(line_id=_LONG, run_id=_LONG, line=_STRING),
}
