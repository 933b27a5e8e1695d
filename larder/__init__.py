"""larder: a Spark-native datamart for food-product nutrition data.

Raw product dumps are cleaned into one current row per barcode (silver), turned
into a star schema (time, brand, category, country and product dimensions plus a
nutrition fact), exposed through two denormalised KPI views, and summarised by
reports, brand rankings, data-quality checks and run metrics.  Every step is a
DataFrame transformation, so Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
