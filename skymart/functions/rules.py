"""Labelling rules, thresholds and lookups shared by the operators.

Every rule is a Spark Column expression, so it stays inside whole-stage
codegen; the first matching branch wins, as in a SQL CASE.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Searched product category -> weather bucket of the business questions.
CATEGORY_BUCKETS = [
    ("rain_products", "Precipitation-Heavy"),
    ("heat_products", "Extreme Heat"),
    ("cold_products", "Extreme Cold"),
]
DEFAULT_BUCKET = "Normal"

# East Coast states used by the second SQL dialect's regional filter.
EAST_COAST_STATES = [
    "ME", "NH", "VT", "MA", "RI", "CT", "NY", "NJ", "PA",
    "DE", "MD", "DC", "VA", "NC", "SC", "GA", "FL",
]

# Known ZIP prefix patterns, tested in this order.
KNOWN_ZIP_PATTERNS = [
    "331**", "112**", "113**", "114**", "103**", "100**",
    "111**", "191**", "021**", "022**", "104**",
]

# WMO weather code ranges (inclusive) and their descriptions.
WEATHER_CODE_RANGES = [
    (0, 0, "Clear sky"),
    (1, 1, "Mainly clear"),
    (2, 2, "Partly cloudy"),
    (3, 3, "Overcast"),
    (45, 49, "Fog"),
    (51, 55, "Drizzle"),
    (56, 57, "Freezing drizzle"),
    (61, 65, "Rain"),
    (66, 67, "Freezing rain"),
    (71, 75, "Snow"),
    (77, 82, "Snow grains/rain showers"),
    (85, 86, "Snow showers"),
    (95, 99, "Thunderstorm"),
]

# Currency code -> display name; other codes get "<code> Currency".
CURRENCY_NAMES = [
    ("USD", "US Dollar"),
    ("GBP", "British Pound"),
    ("EUR", "Euro"),
    ("CAD", "Canadian Dollar"),
]

# Marketplace id -> display name; other ids get "Marketplace <id>".
MARKETPLACE_NAMES = [
    ("MKT_US", "Marketplace United States"),
    ("MKT_GB", "Marketplace United Kingdom"),
    ("MKT_CA", "Marketplace Canada"),
]

# Seller feedback score tiers (upper bounds, exclusive) of the seller question.
SCORE_TIERS = [
    (100, "Low (0-99)"),
    (1000, "Medium (100-999)"),
    (5000, "High (1000-4999)"),
]
SCORE_TIER_TOP = "Very High (5000+)"

# Seller feedback percentage tiers of the seller question.
PERCENTAGE_TIERS = [
    (95, "Poor (<95%)"),
    (97, "Fair (95-97%)"),
    (99, "Good (97-99%)"),
]
PERCENTAGE_TIER_TOP = "Excellent (99%+)"

# Seller dimension bins: score 0 first, then upper bounds (exclusive).
SCORE_BIN_ZERO = "No_Feedback"
SCORE_BINS = [
    (10, "Low_0-9"),
    (100, "Medium_10-99"),
    (1000, "High_100-999"),
    (10000, "Very_High_1000-9999"),
]
SCORE_BIN_TOP = "Excellent_10000+"

PERCENTAGE_BINS = [
    (90, "Poor_0-89"),
    (95, "Good_90-94"),
    (98, "Very_Good_95-97"),
]
PERCENTAGE_BIN_TOP = "Excellent_98-100"

# Feedback bands of the masked serving view.
FEEDBACK_BANDS = [
    (90, "LOW_CONFIDENCE"),
    (95, "MODERATE"),
    (98, "HIGH"),
]
FEEDBACK_BAND_TOP = "EXCELLENT"

# Measured weather thresholds: rain in mm per period, temperature in Celsius.
HEAVY_RAIN_MM = 10.0
HEAT_C = 32.0
COLD_C = -5.0

# Default texts of silver cleaning.
TEXT_DEFAULTS = {
    "product_type": "Unknown",
    "item_location": "Unknown",
    "seller_location": "Unknown",
    "condition": "Unknown",
    "buying_options": "Unknown",
    "weather_category": "Normal",
    "marketplace_id": "MKT_US",
}
DEFAULT_CURRENCY = "USD"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ladder(value: Column, bounds, top: str) -> Column:
    """``value < bound`` ladder; the first bound that holds gives its label."""
    expr = None
    for bound, label in bounds:
        cond = value < F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(top)


def category_bucket(category="weather_category") -> Column:
    """Weather bucket of a searched category; exact, case-sensitive match."""
    c = _col(category)
    expr = None
    for cat, bucket in CATEGORY_BUCKETS:
        expr = F.when(c == cat, bucket) if expr is None else expr.when(c == cat, bucket)
    return expr.otherwise(DEFAULT_BUCKET)


def measured_bucket(rain="rain", temperature="temperature_2m") -> Column:
    """Classify measured weather by rain, then heat, then cold; NULL is Unknown."""
    r, t = _col(rain), _col(temperature)
    return (
        F.when(r.isNull() | t.isNull() | F.isnan(r) | F.isnan(t), "Unknown")
        .when(r > HEAVY_RAIN_MM, "Precipitation-Heavy")
        .when(t >= HEAT_C, "Extreme Heat")
        .when(t <= COLD_C, "Extreme Cold")
        .otherwise("Normal")
    )


def score_tier(score="seller_feedback_score") -> Column:
    return _ladder(_col(score), SCORE_TIERS, SCORE_TIER_TOP)


def percentage_tier(pct="seller_feedback_percentage") -> Column:
    return _ladder(_col(pct), PERCENTAGE_TIERS, PERCENTAGE_TIER_TOP)


def score_bin(score="feedback_score") -> Column:
    s = _col(score)
    return F.when(s == 0, SCORE_BIN_ZERO).otherwise(_ladder(s, SCORE_BINS, SCORE_BIN_TOP))


def percentage_bin(pct="feedback_percentage") -> Column:
    return _ladder(_col(pct), PERCENTAGE_BINS, PERCENTAGE_BIN_TOP)


def feedback_band(pct="seller_feedback_percentage") -> Column:
    return _ladder(_col(pct), FEEDBACK_BANDS, FEEDBACK_BAND_TOP)


def option_complexity(options="buying_option") -> Column:
    """Simple, Complex, Auction or Other; case-sensitive."""
    o = _col(options)
    return (
        F.when(o == "FIXED_PRICE", "Simple")
        .when(o.contains("BEST_OFFER"), "Complex")
        .when(o == "AUCTION", "Auction")
        .otherwise("Other")
    )


def weather_description(code="weather_code") -> Column:
    """WMO description of a weather code; NULL and unlisted codes are Unknown."""
    c = _col(code)
    expr = None
    for lo, hi, label in WEATHER_CODE_RANGES:
        cond = c.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise("Unknown")


def currency_name(code="currency_code") -> Column:
    c = _col(code)
    expr = None
    for k, name in CURRENCY_NAMES:
        expr = F.when(c == k, name) if expr is None else expr.when(c == k, name)
    return expr.otherwise(F.concat(c, F.lit(" Currency")))


def marketplace_name(mid="marketplace_id") -> Column:
    c = _col(mid)
    expr = None
    for k, name in MARKETPLACE_NAMES:
        expr = F.when(c == k, name) if expr is None else expr.when(c == k, name)
    return expr.otherwise(F.concat(F.lit("Marketplace "), c))


def clean_text(value, default: str) -> Column:
    """NULL or empty gives the default; otherwise strip spaces (U+0020) at both ends."""
    v = _col(value)
    return F.when(v.isNull() | (v == ""), F.lit(default)).otherwise(F.trim(v))


def non_negative(value, zero=0) -> Column:
    """NULL or negative gives zero."""
    v = _col(value)
    return F.when(v.isNull() | (v < 0), F.lit(zero)).otherwise(v)


def state_code(location="location_name") -> Column:
    """First two adjacent capital letters A-Z anywhere in the text, else NULL."""
    return F.regexp_substr(_col(location), F.lit("[A-Z]{2}"))


def zip_prefix(location="location_name") -> Column:
    """First three digits of the first five-digit run, else of the first three-digit run."""
    loc = _col(location)
    five = F.regexp_substr(loc, F.lit("[0-9]{5}"))
    three = F.regexp_substr(loc, F.lit("[0-9]{3}"))
    return F.coalesce(F.substring(five, 1, 3), three)


def known_zip_prefix(location="location_name") -> Column:
    """Digits of the first known ``NNN**`` pattern the text contains, else Unknown."""
    loc = _col(location)
    expr = None
    for pattern in KNOWN_ZIP_PATTERNS:
        cond = loc.contains(pattern)
        digits = pattern[:3]
        expr = F.when(cond, digits) if expr is None else expr.when(cond, digits)
    return expr.otherwise("Unknown")


def nan_to_null(value) -> Column:
    """Turn NaN into NULL so that comparisons never read NaN as a large number."""
    v = _col(value)
    return F.nanvl(v, F.lit(None).cast("double"))


def sha256_long15(value) -> Column:
    """First 15 hex digits of the SHA-256 of the UTF-8 text, as a base-16 number."""
    return F.conv(F.substring(F.sha2(_col(value).cast("string"), 256), 1, 15), 16, 10).cast("bigint")


def sha256_hex12(value) -> Column:
    """First 12 hex digits, upper-case, of the SHA-256 of the text."""
    return F.upper(F.substring(F.sha2(_col(value).cast("string"), 256), 1, 12))


def postal_prefix_from_text(location) -> Column:
    """Three digits after ``'postalCode': '`` in dictionary text, else NULL."""
    got = F.regexp_extract(_col(location), r"'postalCode':\s*'([0-9]{3})", 1)
    return F.when(got != "", got)


def country_from_text(location) -> Column:
    """The ``'country'`` value in dictionary text, else NULL."""
    got = F.regexp_extract(_col(location), r"'country':\s*'([^']*)'", 1)
    return F.when(got != "", got)
