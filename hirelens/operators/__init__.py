"""DataFrame operators, one module per subject.

* ``profiling``  row counts, date ranges, status shares, completeness
* ``models``     staging views, the enriched vacancy model and the three marts
* ``kpis``       monthly KPIs, time to fill by role, sourcing effectiveness
* ``rankings``   leaderboard, revenue growth, moving averages, fastest placements
* ``marketing``  channel funnel, weekly cost per lead, clients against openings
* ``checks``     data-quality checks and the model test suite
* ``parity``     migration parity metrics, comparison and sign-off
* ``dashboard``  the tables behind the recruiting dashboard and its filters
* ``row_parity`` row-by-row comparison of a table with its migrated copy
* ``kpi_cube``   vacancy KPIs for every combination of dashboard filters
* ``workload``   open vacancies at month ends, unfilled shares and the revenue forecast
* ``status_history``  the vacancy table against its status history
* ``cleaning``   the raw export cleaning and validation steps and the quality report
"""
