"""Declared schemas and integrity rules of the record tables.

Each table is read with its declared schema, never an inferred one, and the
quality checks read their rules (required columns, text lengths, keys, unique
columns, references) from the specs below.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_B = T.BooleanType()
_D = T.DateType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(10, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


@dataclass(frozen=True)
class TableSpec:
    """A record table: its columns and the rules its rows must obey."""

    name: str
    schema: T.StructType
    required: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    # unique columns compared with trailing blanks removed (fixed-length text)
    unique_trimmed: tuple[str, ...] = ()
    references: dict[str, tuple[str, str]] = field(default_factory=dict)
    # columns identifying a row in reports; several are joined by ','
    row_key: tuple[str, ...] = ("id",)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


EMPLOYEE = TableSpec(
    "employee",
    _schema(("id", _L), ("name", _S), ("password", _S)),
    required=("name", "password"),
    max_length={"name": 100, "password": 100},
    key=("id",),
)

SHIFT = TableSpec(
    "shift",
    _schema(("id", _L), ("clock_in", _TS), ("clock_out", _TS), ("employee_id", _L)),
    references={"employee_id": ("employee", "id")},
)

PERSON = TableSpec(
    "person",
    _schema(("id", _L), ("name", _S), ("password", _S), ("kind", _S), ("email", _S)),
    required=("name", "password", "kind"),
    max_length={"name": 100, "password": 100, "kind": 1, "email": 100},
    key=("id",),
    unique=("email",),
)

POST = TableSpec(
    "post",
    _schema(("id", _L), ("published_at", _TS), ("title", _S), ("body", _S), ("shared", _B)),
    required=("title", "shared"),
    max_length={"title": 100},
    key=("id",),
)

AUTHORSHIP = TableSpec(
    "authorship",
    _schema(("person_id", _L), ("post_id", _L)),
    required=("person_id", "post_id"),
    key=("person_id", "post_id"),
    references={"person_id": ("person", "id"), "post_id": ("post", "id")},
    row_key=("person_id", "post_id"),
)

ADDRESS = TableSpec(
    "address",
    _schema(
        ("id", _L), ("district", _S), ("street", _S), ("number", _S), ("postcode", _S),
        ("person_id", _L),
    ),
    max_length={"district": 100, "street": 100, "number": 5, "postcode": 10},
    key=("id",),
    references={"person_id": ("person", "id")},
)

LOGIN_ATTEMPT = TableSpec(
    "login_attempt",
    _schema(("attempt_id", _L), ("email", _S), ("password", _S), ("attempted_at", _TS)),
    row_key=("attempt_id",),
)

WORKER = TableSpec(
    "worker",
    _schema(("id", _L), ("name", _S), ("tax_id", _S)),
    required=("name", "tax_id"),
    max_length={"name": 100, "tax_id": 11},
    key=("id",),
    unique_trimmed=("tax_id",),
)

HOMEOWNER = TableSpec(
    "homeowner",
    _schema(("id", _L), ("name", _S), ("tax_id", _S)),
    required=("name", "tax_id"),
    max_length={"name": 100, "tax_id": 11},
    key=("id",),
    unique_trimmed=("tax_id",),
)

RESIDENCE = TableSpec(
    "residence",
    _schema(
        ("id", _L), ("owner_id", _L), ("city", _S), ("district", _S), ("street", _S),
        ("unit", _S), ("number", _I), ("size_id", _L),
    ),
    required=("owner_id", "city", "district", "street", "number", "size_id"),
    max_length={"city": 100, "district": 100, "street": 100, "unit": 100},
    key=("id",),
    references={"owner_id": ("homeowner", "id")},
)

CLEANING = TableSpec(
    "cleaning",
    _schema(
        ("id", _L), ("worker_id", _L), ("residence_id", _L), ("job_date", _D), ("done", _B),
        ("feedback", _S), ("paid", _MONEY), ("written_at", _TS),
    ),
    required=("worker_id", "residence_id", "job_date", "done", "paid"),
    key=("id", "job_date", "worker_id"),
    references={"worker_id": ("worker", "id"), "residence_id": ("residence", "id")},
)

SCHEDULE_REQUEST = TableSpec(
    "schedule_request",
    _schema(
        ("request_id", _L), ("worker_id", _L), ("residence_id", _L), ("period", _S),
        ("until", _D), ("n", _I), ("anchor", _D), ("requested_at", _TS),
    ),
    row_key=("request_id",),
)

# Prices as entered; the declared column of the amount is PRICE_AMOUNT.
PRICE = TableSpec(
    "price",
    _schema(
        ("id", _L), ("amount", T.DecimalType(14, 4)), ("valid_from", T.DateType()), ("valid_to", T.DateType()),
        ("size_id", _L),
    ),
)
PRICE_AMOUNT = T.DecimalType(10, 2)

TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (
        EMPLOYEE, SHIFT, PERSON, POST, AUTHORSHIP, ADDRESS, LOGIN_ATTEMPT,
        WORKER, HOMEOWNER, RESIDENCE, CLEANING, SCHEDULE_REQUEST, PRICE,
    )
}

# Size classes of a residence: 1 small, 2 medium, 3 large.
SIZE_CLASSES = (1, 2, 3)

# Kinds of person: 'L' a reader, 'A' an author.
READER = "L"
AUTHOR = "A"
PERSON_KINDS = (READER, AUTHOR)

# Periods of a recurring-visit request.
FORTNIGHTLY = "fortnightly"
MONTHLY = "monthly"
PERIODS = (FORTNIGHTLY, MONTHLY)
