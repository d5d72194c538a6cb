"""Declared schemas of the raw sources and the nine warehouse tables.

Sources are always read with these schemas, never inferred. The warehouse specs carry the
declared types, keys, NOT NULL columns, foreign keys and text length limits that the loader
casts to and the constraint check verifies.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S, D, L, I, DT = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.DateType()

ATTRIBUTE_KEYS = [
    "RestaurantsPriceRange2", "WiFi", "Alcohol", "BusinessAcceptsCreditCards", "OutdoorSeating",
    "GoodForKids", "RestaurantsDelivery", "RestaurantsTakeOut", "WheelchairAccessible",
    "RestaurantsReservations", "NoiseLevel", "ByAppointmentOnly", "Ambience", "BusinessParking",
    "GoodForMeal", "DietaryRestrictions", "Music",
]
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ATTRIBUTES = _struct([(k, S) for k in ATTRIBUTE_KEYS])
HOURS = _struct([(d, S) for d in WEEKDAYS])

RAW_SCHEMAS: dict[str, T.StructType] = {
    "business": _struct([
        ("business_id", S), ("name", S), ("address", S), ("city", S), ("state", S),
        ("postal_code", S), ("latitude", D), ("longitude", D), ("stars", D),
        ("review_count", L), ("is_open", L), ("categories", S), ("attributes", ATTRIBUTES),
        ("hours", HOURS),
    ]),
    "checkin": _struct([("business_id", S), ("date", S)]),
    "tip": _struct([("business_id", S), ("user_id", S), ("date", S), ("text", S),
                    ("compliment_count", S)]),
    "reviewer": _struct(
        [("user_id", S), ("name", S), ("review_count", L), ("member_since", DT),
         ("average_stars", D), ("fans", L), ("useful", L), ("funny", L), ("cool", L)]
        + [(f"compliment_{k}", L) for k in ["hot", "more", "profile", "cute", "list", "note",
                                             "plain", "cool", "funny", "writer", "photos"]]
    ),
    "elite": _struct([("user_id", S), ("year", I)]),
    "review": _struct([
        ("review_id", S), ("business_id", S), ("user_id", S), ("stars", D), ("date", DT),
        ("text", S), ("useful", L), ("funny", L), ("cool", L), ("spark_partition", I),
    ]),
    "friend": _struct([("user_id", S), ("friend_id", S), ("spark_partition", I)]),
}


#: Columns that a source always has, and values for those that some of its exports lack; any other
#: column that an export lacks is NULL.
RAW_KEYS = {
    "business": ["business_id"], "checkin": ["business_id", "date"], "tip": ["business_id", "user_id", "date"],
    "reviewer": ["user_id"], "elite": ["user_id", "year"],
    "review": ["review_id", "business_id", "user_id", "date"], "friend": ["user_id", "friend_id"],
}
RAW_DEFAULTS = {"review": {"useful": 0, "funny": 0, "cool": 0}}


@dataclass(frozen=True)
class TableSpec:
    """Declared shape of one warehouse table."""

    name: str
    columns: list[tuple[str, str]]
    key: list[str]
    not_null: list[str] = field(default_factory=list)
    unique: list[str] = field(default_factory=list)
    # column -> (owning table, owning column)
    foreign_keys: dict[str, tuple[str, str]] = field(default_factory=dict)
    lengths: dict[str, int] = field(default_factory=dict)
    # values of columns that a table to be loaded lacks
    defaults: dict[str, int] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{n} {t}" for n, t in self.columns)

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]


DIM_DATE = TableSpec(
    "dim_date",
    [("date_id", "int"), ("date", "date"), ("year", "int"), ("quarter", "int"), ("month", "int"),
     ("month_name", "string"), ("day", "int"), ("day_name", "string"), ("is_weekend", "int")],
    key=["date_id"], not_null=["date", "year", "quarter", "month", "day"],
    lengths={"month_name": 20, "day_name": 20},
)
DIM_LOCATION = TableSpec(
    "dim_location",
    [("location_id", "bigint"), ("address", "string"), ("city", "string"), ("state", "string"),
     ("postal_code", "string"), ("latitude", "double"), ("longitude", "double")],
    key=["location_id"],
    lengths={"address": 4000, "city": 255, "state": 50, "postal_code": 20},
)
DIM_BUSINESS = TableSpec(
    "dim_business",
    [("business_id", "string"), ("location_id", "bigint"), ("name", "string"),
     ("categories", "string"), ("is_open", "int"), ("listed_stars", "decimal(3,2)"),
     ("listed_reviews", "bigint"), ("price_tier", "int"), ("wifi", "string"),
     ("alcohol", "string"), ("parking_garage", "int"), ("parking_street", "int"),
     ("accepts_cards", "int"), ("outdoor_seating", "int"), ("vegetarian", "int"),
     ("kid_friendly", "int"), ("delivery", "int"), ("takeout", "int"), ("wheelchair", "int")],
    key=["business_id"], not_null=["name"],
    foreign_keys={"location_id": ("dim_location", "location_id")},
    lengths={"business_id": 22, "name": 255, "categories": 1000, "wifi": 20, "alcohol": 50},
)
DIM_CATEGORY = TableSpec(
    "dim_category", [("category_id", "bigint"), ("category", "string")],
    key=["category_id"], not_null=["category"], unique=["category"], lengths={"category": 255},
)
BRIDGE_BUSINESS_CATEGORY = TableSpec(
    "bridge_business_category", [("business_id", "string"), ("category_id", "bigint")],
    key=["business_id", "category_id"],
    foreign_keys={"business_id": ("dim_business", "business_id"),
                  "category_id": ("dim_category", "category_id")},
    lengths={"business_id": 22},
)
DIM_USER = TableSpec(
    "dim_user",
    [("user_id", "string"), ("name", "string"), ("joined_on", "date"),
     ("review_count", "bigint"), ("fans", "bigint"), ("avg_stars", "decimal(3,2)"),
     ("is_elite", "int"), ("elite_years", "bigint")],
    key=["user_id"], lengths={"user_id": 22, "name": 255}, defaults={"elite_years": 0},
)
FACT_REVIEW = TableSpec(
    "fact_review",
    [("review_id", "string"), ("business_id", "string"), ("user_id", "string"),
     ("date_id", "int"), ("stars", "int"), ("useful", "bigint"), ("funny", "bigint"),
     ("cool", "bigint")],
    key=["review_id"], not_null=["business_id", "user_id", "date_id"],
    foreign_keys={"business_id": ("dim_business", "business_id"),
                  "user_id": ("dim_user", "user_id"), "date_id": ("dim_date", "date_id")},
    lengths={"review_id": 22, "business_id": 22, "user_id": 22},
    defaults={"useful": 0, "funny": 0, "cool": 0},
)
FACT_CHECKIN = TableSpec(
    "fact_checkin", [("business_id", "string"), ("date_id", "int"), ("checkins", "bigint")],
    key=["business_id", "date_id"],
    foreign_keys={"business_id": ("dim_business", "business_id"),
                  "date_id": ("dim_date", "date_id")},
    lengths={"business_id": 22}, defaults={"checkins": 0},
)
FACT_TIP = TableSpec(
    "fact_tip",
    [("business_id", "string"), ("user_id", "string"), ("date_id", "int"),
     ("compliments", "bigint")],
    key=[], not_null=["business_id", "user_id", "date_id"],
    foreign_keys={"business_id": ("dim_business", "business_id"),
                  "user_id": ("dim_user", "user_id"), "date_id": ("dim_date", "date_id")},
    lengths={"business_id": 22, "user_id": 22}, defaults={"compliments": 0},
)

# Load order: every table comes after the tables its foreign keys point to.
WAREHOUSE_SPECS: list[TableSpec] = [
    DIM_DATE, DIM_LOCATION, DIM_BUSINESS, DIM_CATEGORY, BRIDGE_BUSINESS_CATEGORY, DIM_USER,
    FACT_REVIEW, FACT_CHECKIN, FACT_TIP,
]
SPECS_BY_NAME = {s.name: s for s in WAREHOUSE_SPECS}
