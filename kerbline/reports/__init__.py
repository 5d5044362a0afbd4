"""Reports on demand, revenue, routes and fleets."""
