"""The star schema (seven dimensions and one sales fact table) and the extract that dashboards read."""
