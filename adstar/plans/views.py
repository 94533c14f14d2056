"""The warehouse's four summary views, registered for ``spark.sql``."""

from __future__ import annotations

from adstar.operators import reports
from adstar.plans.warehouse import InsightWarehouse


def register_views(wh: InsightWarehouse) -> list[str]:
    """Register ``v_daily_overview``, ``v_campaign_performance``,
    ``v_demographics_summary`` and ``v_region_summary`` as temporary views."""
    views = {
        "v_daily_overview": reports.daily_overview_view(wh.date_dim, reports.summary_daily(wh.performance)),
        "v_campaign_performance": reports.campaign_performance_view(wh.performance, wh.campaign_dim),
        "v_demographics_summary": reports.demographics_summary_view(wh.demographics),
        "v_region_summary": reports.region_summary_view(wh.regions),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
