"""Score bands and their colours. Bands have unequal widths, so they are a
`when` chain rather than `width_bucket`. Scores outside 0-100 have no band."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band labels, low to high; 100 falls in the last band.
BANDS = ("[0,60)", "[60,70)", "[70,80)", "[80,90)", "[90,100]")
BAND_EDGES = (0.0, 60.0, 70.0, 80.0, 90.0, 100.0)
# Tile colours for the bands, low to high (red, orange, yellow, light green, green).
BAND_COLOURS = ("#ff001a", "#ffbf42", "#fefe56", "#91fd57", "#00ca3f")
# Colour of a tile without a band.
NO_BAND_COLOUR = "#808080"
# Fill of total tiles in the student grid and text on ordinary tiles.
TOTAL_FILL = "gray66"
TILE_TEXT = "gray33"
MASTERY_THRESHOLD = 80.0


def band_order(score: Column) -> Column:
    """1-5 for the bands above, NULL for NULL or out-of-range scores."""
    out = F.when((score >= BAND_EDGES[-2]) & (score <= BAND_EDGES[-1]), F.lit(len(BANDS)))
    for i in range(len(BANDS) - 2, -1, -1):
        out = out.when((score >= BAND_EDGES[i]) & (score < BAND_EDGES[i + 1]), F.lit(i + 1))
    return out.cast("int")


def _lookup(order: Column, values: tuple[str, ...]) -> Column:
    # A CASE chain rather than an array lookup: a NULL order must give NULL.
    out = F.when(order == 1, F.lit(values[0]))
    for i, v in enumerate(values[1:], start=2):
        out = out.when(order == i, F.lit(v))
    return out


def band_label(order: Column) -> Column:
    return _lookup(order, BANDS)


def band_colour(order: Column) -> Column:
    return F.coalesce(_lookup(order, BAND_COLOURS), F.lit(NO_BAND_COLOUR))


def is_mastered(score: Column, threshold: float = MASTERY_THRESHOLD) -> Column:
    """Score at or above the threshold; NULL with the score."""
    return score >= F.lit(float(threshold))
