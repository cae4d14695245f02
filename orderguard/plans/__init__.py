"""End-to-end jobs.  Each job takes ``(spark, root)``, where ``root`` is the
folder holding the operational tables, feeds and landed order messages, and
returns a DataFrame; jobs that write tables put them below a fresh folder of
the session's checkpoint root and return what they wrote, read back."""
