"""Column expressions built from Spark's built-in functions."""

from grantflow.functions.calls import (call_year, cluster_code, destination_code,
                                       matches_pillar, pick_destination)
from grantflow.functions.dates import (epoch_ms_to_date, month_label, parse_feed_time,
                                       stage_deadline, utc_date)
from grantflow.functions.lookup import (cluster_colour, cluster_name, country_dimension,
                                        hyperlink, iso_country, org_link, parent_cluster,
                                        project_link, topic_link, with_country_name)
from grantflow.functions.money import (clean_money, flag, money_fails, participant_code,
                                       whole_number)

__all__ = [
    "call_year", "cluster_code", "destination_code", "matches_pillar", "pick_destination",
    "epoch_ms_to_date", "month_label", "parse_feed_time", "stage_deadline", "utc_date",
    "cluster_colour", "cluster_name", "country_dimension", "hyperlink", "iso_country",
    "org_link", "parent_cluster", "project_link", "topic_link", "with_country_name",
    "clean_money", "flag", "money_fails", "participant_code", "whole_number",
]
