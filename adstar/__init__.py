"""adstar: a Spark-native warehouse and reporting library for social advertising data.

Raw ad-insights pages, spreadsheet exports and posted JSON batches are cleaned into a
star schema (date, campaign, age, gender and region dimensions; performance,
demographic and region facts) and read back as marketing reports. Every job is a
DataFrame plan; nothing is collected to the driver except tiny fixed lookups.
"""

__version__ = "0.1.0"
