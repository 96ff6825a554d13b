"""Reusable relational building blocks."""

from grantflow.operators.graph import connected_components
from grantflow.operators.ordering import (keep_first, ordered_distinct, positions,
                                          sorted_distinct, top_per_group)
from grantflow.operators.relational import (anti_join_ids, calendar_order, distinct_labels,
                                            filter_calendar_year, filter_countries, flatten_positions,
                                            flatten_structs, funded_count, funding_stats, in_source_order,
                                            positive_total, project_columns, tag_programme,
                                            union_programmes, unnest_first_or_all)

__all__ = ["connected_components", "keep_first", "ordered_distinct", "positions", "sorted_distinct",
           "top_per_group", "anti_join_ids", "calendar_order", "distinct_labels", "filter_calendar_year",
           "filter_countries", "flatten_positions", "flatten_structs", "funded_count", "funding_stats",
           "in_source_order", "positive_total", "project_columns", "tag_programme", "union_programmes",
           "unnest_first_or_all"]
