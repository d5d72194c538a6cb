"""Cuisine families and reviewer profiles.

Two cuisine taxonomies map a category name, by exact case-sensitive match, to a family; the
first family whose list holds the name wins. The detailed one serves the cuisine-performance
report and the coarse one the reviewer-profile cuisine report. Both are small fixed lookups,
so they become map literals evaluated inside generated code rather than joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Detailed cuisine families, in priority order, with the category names each one holds.
DETAILED_FAMILIES: list[tuple[str, list[str]]] = [
    ("American", ["American (New)", "American (Traditional)", "Comfort Food", "Southern",
                  "Soul Food"]),
    ("Italian / Pizza", ["Italian", "Pizza", "Sicilian", "Tuscan"]),
    ("Latin / Mexican", ["Mexican", "Tex-Mex", "Tacos", "Latin American", "Caribbean"]),
    ("Chinese", ["Chinese", "Cantonese", "Dim Sum", "Noodles"]),
    ("Japanese / Sushi", ["Japanese", "Sushi Bars", "Ramen", "Izakaya"]),
    ("Other Asian", ["Thai", "Vietnamese", "Korean", "Asian Fusion"]),
    ("Indian / Pakistani", ["Indian", "Pakistani"]),
    ("Mediterranean", ["Mediterranean", "Greek", "Lebanese", "Turkish", "Middle Eastern"]),
    ("French", ["French"]),
    ("Bistros", ["Bistros", "Creperies"]),
    ("Seafood", ["Seafood"]),
    ("Fish & Chips", ["Fish & Chips"]),
    ("Grill / BBQ", ["Steakhouses", "Barbeque", "BBQ"]),
    ("Fast Food", ["Burgers", "Fast Food", "Chicken Wings"]),
    ("Sandwiches / Salads", ["Sandwiches", "Salad", "Soup"]),
    ("Brunch", ["Breakfast & Brunch", "Brunch"]),
    ("Cafes / Desserts", ["Coffee & Tea", "Cafes", "Bakeries", "Desserts",
                          "Ice Cream & Frozen Yogurt"]),
    ("Bars", ["Bars", "Pubs", "Lounges"]),
    ("Nightlife", ["Nightlife"]),
    ("Veggie / Healthy", ["Vegan", "Vegetarian", "Gluten-Free", "Healthy"]),
]

# Coarse cuisine families, in priority order, with the category names each one holds.
COARSE_FAMILIES: list[tuple[str, list[str]]] = [
    ("American", ["American (New)", "American (Traditional)", "Comfort Food"]),
    ("Italian / Pizza", ["Italian", "Pizza"]),
    ("Latin / Mexican", ["Mexican", "Tex-Mex", "Tacos"]),
    ("Chinese", ["Chinese", "Cantonese", "Szechuan"]),
    ("Japanese / Sushi", ["Japanese", "Sushi Bars", "Ramen"]),
    ("Other Asian", ["Thai", "Vietnamese", "Korean", "Asian Fusion"]),
    ("Indian / Pakistani", ["Indian", "Pakistani"]),
    ("Mediterranean", ["Mediterranean", "Greek", "Middle Eastern"]),
    ("Grill / BBQ", ["Steakhouses", "Barbeque"]),
    ("Fast Food", ["Burgers", "Fast Food", "Chicken Wings"]),
    ("Brunch", ["Breakfast & Brunch"]),
    ("Seafood", ["Seafood"]),
]

TAXONOMIES = {"detailed": DETAILED_FAMILIES, "coarse": COARSE_FAMILIES}


def first_family_lookup(families: list[tuple[str, list[str]]]) -> dict[str, str]:
    """Category name -> its first family."""
    lookup: dict[str, str] = {}
    for family, names in families:
        for name in names:
            lookup.setdefault(name, family)
    return lookup


def family_of(category: Column, taxonomy: str = "detailed") -> Column:
    """The family of a category name, NULL when unmapped."""
    lookup = first_family_lookup(TAXONOMIES[taxonomy])
    pairs = [F.lit(x) for kv in sorted(lookup.items()) for x in kv]
    return F.try_element_at(F.create_map(*pairs), category)


def classify_cuisine(dim_category: DataFrame, taxonomy: str = "detailed") -> DataFrame:
    """One row per category with its family (NULL when unmapped)."""
    return dim_category.select("category", family_of(F.col("category"), taxonomy).alias("family"))


def family_case_sql(column: str, taxonomy: str) -> str:
    """The same lookup as a SQL CASE expression, first match winning."""
    branches = " ".join(
        "WHEN {c} IN ({v}) THEN '{f}'".format(
            c=column, f=family.replace("'", "''"),
            v=", ".join("'" + n.replace("'", "''") + "'" for n in names))
        for family, names in TAXONOMIES[taxonomy])
    return f"CASE {branches} END"


# Reviewer profiles: elite first, then accounts stating more than ``expert_above`` reviews.
ELITE, EXPERT, OCCASIONAL = "1. ELITE", "2. EXPERT", "3. OCCASIONAL"


def reviewer_profile(is_elite: Column, review_count: Column, expert_above: int = 50) -> Column:
    return (F.when(is_elite == 1, F.lit(ELITE))
            .when(review_count > expert_above, F.lit(EXPERT))
            .otherwise(F.lit(OCCASIONAL)))


def classify_reviewer(dim_user: DataFrame, expert_above: int = 50) -> DataFrame:
    """One profile per user of the user dimension."""
    return dim_user.select(
        "user_id",
        reviewer_profile(F.col("is_elite"), F.col("review_count"), expert_above).alias("profile"))


def profile_case_sql(expert_above: int = 50) -> str:
    return (f"CASE WHEN is_elite = 1 THEN '{ELITE}' WHEN review_count > {expert_above} "
            f"THEN '{EXPERT}' ELSE '{OCCASIONAL}' END")
