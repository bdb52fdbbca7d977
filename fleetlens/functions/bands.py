"""Percentage thresholds and their report labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

from fleetlens.functions.kinds import CPU, DISK, MEMORY

# A host triggers an alert when its mean for a metric kind exceeds this threshold.
MEAN_THRESHOLDS: Mapping[str, float] = {CPU: 70, MEMORY: 80, DISK: 85}

CPU_PEAK_THRESHOLD = 80
DISK_WARNING = 70
DISK_CRITICAL = 85
FREE_MEMORY_CRITICAL = 30

# Status labels shown to on-call staff.
OK = "✅ OK"
WARNING = "⚠️ ALERTA"
ALERT = "🔴 ALERTA"
CRITICAL = "🔴 CRÍTICO"
RISING = "📈 CRESCENTE"
FALLING = "📉 DECRESCENTE"
STEADY = "➡️ ESTÁVEL"
SUSTAINED_CPU_ALERT = "🔴 ALERTA: CPU ALTA SUSTENTADA!"
CPU_GROWTH_ALERT = "⚠️ CPU em crescimento exponencial! De %.2f%% para %.2f%%"


def exceeds_threshold(
    kind: Column, mean: Column, thresholds: Mapping[str, float] = MEAN_THRESHOLDS
) -> Column:
    """Return whether ``mean`` exceeds the threshold for its metric kind."""
    return mean > coalesce(
        *(when(kind == name, value) for name, value in thresholds.items())
    )


def disk_status(peak: Column, warning: float, critical: float) -> Column:
    """Classify peak disk usage as OK, warning or critical."""
    return when(peak > critical, CRITICAL).when(peak > warning, WARNING).otherwise(OK)


def trend_direction(first: Column, last: Column) -> Column:
    """Classify a series as rising, falling or steady from its first and last values."""
    return when(last > first, RISING).when(last < first, FALLING).otherwise(STEADY)


def load_category(cpu_percent: Column) -> Column:
    """Bucket CPU load into five equal-width histogram bins."""
    return (
        when(cpu_percent > 80, "CRÍTICO")
        .when(cpu_percent > 60, "ALTO")
        .when(cpu_percent > 40, "MÉDIO")
        .when(cpu_percent > 20, "BAIXO")
        .otherwise("OCIOSO")
    )


def cpu_band(cpu_percent: Column) -> Column:
    """Map CPU utilization to a health label, from idle to saturated."""
    return (
        when(cpu_percent < 20, "Muito ocioso")
        .when(cpu_percent <= 50, "Saudável")
        .when(cpu_percent <= CPU_PEAK_THRESHOLD, "Atenção")
        .when(cpu_percent <= 95, "Critico")
        .otherwise("Saturado")
    )


def memory_band(free_percent: Column) -> Column:
    """Map the percentage of free memory to a health label."""
    return (
        when(free_percent < FREE_MEMORY_CRITICAL, "Crítico")
        .when(free_percent <= 50, "Aceitável")
        .otherwise("Saudável")
    )


def disk_band(used_percent: Column) -> Column:
    """Map the percentage of used disk space to a health label."""
    return (
        when(used_percent < DISK_WARNING, "OK")
        .when(used_percent <= DISK_CRITICAL, "Limpeza em breve")
        .otherwise("Crítico")
    )
