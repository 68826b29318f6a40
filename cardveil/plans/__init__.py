"""Predefined queries over a warehouse directory, each a function of ``(spark, data_dir)``.

Plans connect the tables defined by :class:`cardveil.plans.warehouse.Warehouse` to the operators and jobs. Plans
that write output also accept a ``work_dir``, which defaults to scratch space. Each module has a companion ``_sql``
module with equivalent DuckDB queries that the tests use as a reference.
"""
