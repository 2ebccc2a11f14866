"""Writers: warehouse tables and lake objects."""
