"""Jobs that keep warehouse tables up to date: incremental loads and the end-to-end build."""
