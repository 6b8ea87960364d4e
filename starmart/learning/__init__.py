"""Statistical models trained on the warehouse's fact tables."""
