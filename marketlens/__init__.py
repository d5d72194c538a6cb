"""marketlens: a Spark-native warehouse and analytics library for local-business review data.

Raw listings, reviewer accounts, reviews, check-ins, tips and friendships are cleaned and
loaded into a constraint-checked star schema; reports over that schema answer where demand
for restaurants outruns quality, which services go with better ratings, how reviewer
segments differ and how activity moves through the year.
"""

__version__ = "0.1.0"
