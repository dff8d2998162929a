"""Default city list, used when the input data does not include one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazeline.operators.frames import create_local_df
from hazeline.sources.tables import SCHEMAS

# Name, latitude and longitude of 28 Indian cities with continuous monitoring.
INDIAN_CITIES = (
    ("Agartala", 23.8315, 91.2868),
    ("Ahmedabad", 23.0225, 72.5714),
    ("Amaravati", 16.5062, 80.6480),
    ("Amritsar", 31.6340, 74.8723),
    ("Baddi", 30.9578, 76.7914),
    ("Bengaluru", 12.9716, 77.5946),
    ("Bhubaneswar", 20.2961, 85.8245),
    ("Chandigarh", 30.7333, 76.7794),
    ("Chennai", 13.0827, 80.2707),
    ("Dehradun", 30.3165, 78.0322),
    ("Delhi", 28.6139, 77.2090),
    ("Gangtok", 27.3389, 88.6065),
    ("Guwahati", 26.1445, 91.7362),
    ("Gurugram", 28.4595, 77.0266),
    ("Hyderabad", 17.3850, 78.4867),
    ("Imphal", 24.8170, 93.9368),
    ("Jaipur", 26.9124, 75.7873),
    ("Kohima", 25.6751, 94.1086),
    ("Kolkata", 22.5726, 88.3639),
    ("Lucknow", 26.8467, 80.9462),
    ("Mumbai", 19.0760, 72.8777),
    ("Nagpur", 21.1458, 79.0882),
    ("Naharlagun", 27.1047, 93.6952),
    ("Patna", 25.5941, 85.1376),
    ("Raipur", 21.2514, 81.6296),
    ("Shillong", 25.5788, 91.8933),
    ("Srinagar", 34.0837, 74.7973),
    ("Thiruvananthapuram", 8.5241, 76.9366),
)


def indian_cities(spark: SparkSession) -> DataFrame:
    """Return the default city list as a DataFrame with the ``cities`` schema."""
    return create_local_df(spark, INDIAN_CITIES, SCHEMAS["cities"])
