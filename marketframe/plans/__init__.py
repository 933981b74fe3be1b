"""End-to-end jobs over a folder of tables; each query function takes (spark, root)."""
