"""Jobs that change tables: loads, repairs, backups and exports."""
