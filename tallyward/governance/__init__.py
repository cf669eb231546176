"""Access control: policies, data sharing, role graphs and user provisioning."""
