"""Dashboard datasets: filters, filter combinations and chart KPIs."""
