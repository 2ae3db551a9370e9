"""DataFrame -> DataFrame transforms, shared by batch jobs and streams."""
