"""courtline: a Spark-native basketball data warehouse.

Raw schedule, roster, box-score and play-by-play feeds are modelled into a
star schema of four dimensions and six facts, loaded by keyed upsert or full
refresh, checked by fifteen data-quality rules and queried for game, team and
player analytics.  Every job is a lazy DataFrame plan; only the load jobs
write.
"""

__all__ = ["schema"]
