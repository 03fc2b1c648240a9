"""pitwall: a Spark-native build of a motor-racing star schema.

Raw race tables are cleaned and keyed (staging), rolled up to one row per race
and driver (rollups), published as dimensions and a fact (star) and summarised
into circuit and driver marts. Incremental loading, contracts, run auditing and
data-quality checks are plain DataFrame functions built from Spark expressions.
"""

__version__ = "0.1.0"
