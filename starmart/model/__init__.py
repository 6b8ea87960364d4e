"""The star schema: four dimension tables, six fact tables and the transformations that build them from the feeds."""
