"""The per-run KPIs and their drill-downs to clusters, nodes and radios."""
