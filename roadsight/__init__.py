"""roadsight: Spark-native analytics for road-collision report tables.

Operators are DataFrame-in / DataFrame-out and know no collision column
names; ``roadsight.plans`` configures them into the collision study and its
audits, amendment merges, models and streaming jobs.
"""

__version__ = "0.1.0"
