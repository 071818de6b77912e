"""Reusable table operators: filters, joins, aggregates, ranking, sampling, SQL."""

from isobar.operators.aggregates import (
    arg_extreme,
    count_by,
    count_distinct_by,
    distinct_keys,
    exact_sum,
    group_extremes,
    max_period_total,
    mean_by,
    mean_of_station_means,
    mean_station_total,
    monthly_baseline,
    period_totals,
    station_month_means,
    weighted_mean,
)
from isobar.operators.filters import filter_above, filter_band, filter_before, filter_years, non_null
from isobar.operators.joins import (
    attach_coordinates,
    checked_broadcast,
    join_station_summaries,
    region_members,
    restrict_to_region,
    rows_at_extreme,
    subtract_baseline,
)
from isobar.operators.ranking import first_k, order_results, preview, top_and_bottom
from isobar.operators.sampling import sample_readings
from isobar.operators.sql import sql_over_views

__all__ = [
    "arg_extreme", "attach_coordinates", "checked_broadcast", "count_by",
    "count_distinct_by", "distinct_keys", "exact_sum", "filter_above", "filter_band",
    "filter_before", "filter_years", "first_k", "group_extremes", "join_station_summaries",
    "max_period_total", "mean_by", "mean_of_station_means", "mean_station_total",
    "monthly_baseline", "non_null", "order_results", "period_totals", "preview",
    "region_members", "restrict_to_region", "rows_at_extreme", "sample_readings",
    "sql_over_views", "station_month_means", "subtract_baseline", "top_and_bottom",
    "weighted_mean",
]
