"""RFID location and inventory analytics on Apache Spark.

Ceiling readers report item events (a tag moved) and door readers report threshold events (a tag crossed a threshold).
This package ingests both feeds and derives each tag's location and the inventory count per product and location.
"""
