"""Small SQL fragments shared by the DuckDB statements of the jobs."""


def bucket(col: str, size_us: int, offset_us: int = 0) -> str:
    """Start of the epoch-aligned window of ``size_us`` microseconds holding ``col``."""
    shifted = f"(epoch_us({col}) - {offset_us})"
    return (f"(to_timestamp(0) + to_microseconds("
            f"{shifted} - ((({shifted} % {size_us}) + {size_us}) % {size_us}) + {offset_us}))")


def plus_us(col: str, us: int) -> str:
    return f"({col} + to_microseconds({us}))"


HOUR = 3_600_000_000
MINUTE = 60_000_000
SECOND = 1_000_000
DAY = 86_400_000_000

# The watermark in force on arrival of each edit: largest earlier ts minus 10 minutes.
EDIT_WM = (
    "SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    " - INTERVAL 10 MINUTE AS wm FROM edit_events"
)


# Decoded view of a topic dump: ``j`` is the value text when it holds one JSON object.
def topic_json(table: str) -> str:
    return (f"SELECT *, CASE WHEN value IS NOT NULL AND json_valid(decode(value)) "
            f"AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j FROM {table}")


def jint(path: str, j: str = "j") -> str:
    """Integer at a JSON path (64-bit), else NULL."""
    return (f"CASE WHEN json_type({j}, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract({j}, '{path}') AS BIGINT) END")


def jstr(path: str, j: str = "j") -> str:
    return f"CASE WHEN json_type({j}, '{path}') = 'VARCHAR' THEN json_extract_string({j}, '{path}') END"


def jnum(path: str, j: str = "j") -> str:
    return (f"CASE WHEN json_type({j}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN json_extract({j}, '{path}')::DOUBLE END")


# Metric messages decoded; ``valid`` marks a non-empty string name and an integer timestamp.
METRICS = f"""
m0 AS ({topic_json('metric_messages')}),
m1 AS (SELECT *, {jstr('$.name')} AS name, {jint('$.timestamp')} AS event_ms,
              {jstr('$.tags.host_ip')} AS host_ip, {jstr('$.tags.cluster')} AS cluster,
              {jnum('$.fields.used_percent')} AS used_percent FROM m0),
metrics AS (SELECT *, (name IS NOT NULL AND name <> '' AND event_ms IS NOT NULL) AS valid FROM m1)
"""

# Product messages decoded; ``valid_price`` marks integer id and integer price.
PRODUCTS = f"""
p0 AS ({topic_json('product_messages')}),
products AS (SELECT *, {jint('$.id')} AS id, {jint('$.price')} AS price, {jint('$.status')} AS status FROM p0)
"""

# User messages decoded with the load checks; ``reason`` is null for a loadable message.
USERS = f"""
u0 AS ({topic_json('user_messages')}),
u1 AS (SELECT *, {jint('$.id')} AS id, {jstr('$.username')} AS username, {jint('$.age')} AS age_l,
              json_type(j, '$.createDate') AS cd_type, {jint('$.createDate')} AS create_ms FROM u0),
users AS (SELECT *, CASE
  WHEN j IS NULL THEN 'not_json'
  WHEN id IS NULL OR id < 0 OR id > 4294967295 THEN 'bad_id'
  WHEN username IS NULL OR length(username) > 100 THEN 'bad_username'
  WHEN age_l IS NULL OR age_l < -2147483648 OR age_l > 2147483647 THEN 'bad_age'
  WHEN cd_type IS NOT NULL AND cd_type <> 'NULL' AND create_ms IS NULL THEN 'bad_create_date'
  END AS reason FROM u1)
"""
