"""Jobs of ``(spark, folder)``: read a folder of tables, compose operators,
write what the job owns and return its result. Each module keeps the SQL
that states its jobs' results beside them (``*_SQL`` constants)."""
