"""Business rules for the ticket transform, and their two presets."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from types import MappingProxyType

# Fill values for nulls. An open ticket has no resolution summary or hours yet.
UNKNOWN_REGION = "Unknown"
PENDING_SUMMARY = "Pending"
OPEN_HOURS = 0.0

# Timestamp format of `created_at` in the export.
CREATED_AT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

# Statuses that count as resolved.
RESOLVED_STATUSES = ("Resolved",)

# SLA resolution limit for each plan, in hours.
SLA_HOURS = MappingProxyType({"Standard": 48, "Gold": 24, "Platinum": 8})

# Score for each sentiment level.
SENTIMENT_SCORES = MappingProxyType(
    {
        "Very_Negative": -2,
        "Negative": -1,
        "Neutral": 0,
        "Positive": 1,
        "Very_Positive": 2,
    }
)

# The CSAT rating scale, the highest detractor rating, and the neutral rating.
RATINGS = (1, 2, 3, 4, 5)
DETRACTOR_MAX = 2
NEUTRAL_RATING = 3

# Upper bounds, in hours, of the Fast, Normal and Slow resolution buckets.
SPEED_BOUNDS = (4, 24, 72)


@dataclass(frozen=True)
class Rules:
    """Configurable business rules for `transform_tickets`.

    Attributes:
        any_sentiment_spelling: Match sentiment levels case-insensitively, treating a space as `_`.
            If False, the two extreme levels score 0, because title-casing turns
            `Very_Negative` into `Very_negative` before the lookup.
        only_valid_ratings: Assign no bucket to a missing or out-of-range rating. If False, an
            unrated ticket is classified as `Promoter`.
    """

    sla_hours: Mapping[str, float] = field(default_factory=lambda: SLA_HOURS)
    resolved_statuses: tuple[str, ...] = RESOLVED_STATUSES
    speed_bounds: tuple[float, float, float] = SPEED_BOUNDS
    any_sentiment_spelling: bool = False
    only_valid_ratings: bool = False


# The default rules, which existing dashboards depend on.
AS_CODED = Rules()

# The rules as documented: sentiment ranges from -2 to 2, and only valid ratings are bucketed.
CORRECTED = Rules(any_sentiment_spelling=True, only_valid_ratings=True)
