"""End-to-end pipelines, from feed files to a loaded and validated warehouse."""
