"""Business rules that transform staged rows into mart changes. They perform no file I/O."""
