"""DataFrame transforms of the service, shared by batch jobs and streams."""
