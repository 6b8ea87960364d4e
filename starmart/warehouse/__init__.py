"""Load transformed tables into the warehouse and publish it to a database."""
