"""Runnable jobs and reports: they read input tables, apply operators, and write what has to last.

Every entry point takes a session and the folder of the input tables, and returns its main result.
Those that write also take an ``output`` folder and a ``run_time``; see ``daymark.plans.runs``. Where SQL
can state a result, a ``.sql`` file of the same name beside the code does, and the tests compare the two.
"""
