"""Reports over the stored tables: audits, dashboards, climate statistics and forecast accuracy."""
