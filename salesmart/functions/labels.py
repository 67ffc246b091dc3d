"""Business labels and the rules that assign them.

The label texts are what report readers see and what dashboards filter
on, so they are kept exactly as published, Portuguese included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFM segment labels.
CHAMPIONS = "Champions"
LOYAL = "Leais"
POTENTIAL = "Potencial"
AT_RISK = "Em Risco"
LOST = "Perdidos"

# Name that pools every product name outside the top ranks.
OTHERS = "Outros"

# Growth colours: positive, negative, flat.
GROWTH_UP_COLOR = "Verde"
GROWTH_DOWN_COLOR = "Vermelho"
GROWTH_FLAT_COLOR = "Cinza"

# Trend icons: up, down, flat (U+25B2, U+25BC, U+25BA).
TREND_UP_ICON = "▲"
TREND_DOWN_ICON = "▼"
TREND_FLAT_ICON = "►"
TREND_ICON_BAND = 0.05

# Target status labels: met (U+2705), near (U+26A0 U+FE0F), below (U+274C).
TARGET_MET = "✅ Meta Atingida"
TARGET_NEAR = "⚠️ Próximo da Meta"
TARGET_BELOW = "❌ Abaixo da Meta"
TARGET_NEAR_FROM = 0.90

# ABC class bounds on the running revenue share, and the measure-style labels.
ABC_A_UPTO = 80.0
ABC_B_UPTO = 95.0
ABC_CURVE_A = "A - 80%"
ABC_CURVE_B = "B - 15%"
ABC_CURVE_C = "C - 5%"


def rfm_segment(r: str | Column = "r_score", f: str | Column = "f_score") -> Column:
    """Segment from the recency and frequency scores; the first matching rule wins.

    Monetary value does not enter the grid.
    """
    r = F.col(r) if isinstance(r, str) else r
    f = F.col(f) if isinstance(f, str) else f
    return (
        F.when((r >= 4) & (f >= 4), F.lit(CHAMPIONS))
        .when((r >= 3) & f.between(3, 4), F.lit(LOYAL))
        .when((r >= 4) & (f <= 2), F.lit(POTENTIAL))
        .when(r.between(2, 3) & f.between(2, 4), F.lit(AT_RISK))
        .otherwise(F.lit(LOST))
    )


def abc_class(pct: str | Column) -> Column:
    """A up to 80% of running revenue share, B up to 95%, else C (share in percent)."""
    p = F.col(pct) if isinstance(pct, str) else pct
    return F.when(p <= ABC_A_UPTO, "A").when(p <= ABC_B_UPTO, "B").otherwise("C")


def abc_curve_label(share: str | Column) -> Column:
    """Measure-style ABC label from a running share given as a fraction."""
    s = F.col(share) if isinstance(share, str) else share
    return (
        F.when(s <= ABC_A_UPTO / 100, ABC_CURVE_A)
        .when(s <= ABC_B_UPTO / 100, ABC_CURVE_B)
        .otherwise(ABC_CURVE_C)
    )


def growth_color(growth: str | Column) -> Column:
    g = F.col(growth) if isinstance(growth, str) else growth
    return F.when(g > 0, GROWTH_UP_COLOR).when(g < 0, GROWTH_DOWN_COLOR).otherwise(GROWTH_FLAT_COLOR)


def growth_icon(growth: str | Column) -> Column:
    g = F.col(growth) if isinstance(growth, str) else growth
    return (
        F.when(g > TREND_ICON_BAND, TREND_UP_ICON)
        .when(g < -TREND_ICON_BAND, TREND_DOWN_ICON)
        .otherwise(TREND_FLAT_ICON)
    )


def target_status(attainment: str | Column) -> Column:
    a = F.col(attainment) if isinstance(attainment, str) else attainment
    return F.when(a >= 1, TARGET_MET).when(a >= TARGET_NEAR_FROM, TARGET_NEAR).otherwise(TARGET_BELOW)
