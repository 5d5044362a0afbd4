"""The dimensional model: staged trips, the zone dimension, trip facts and the revenue mart."""
