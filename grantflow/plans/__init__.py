"""Report plans over the grant table: funding by territory, sector, project and period."""
