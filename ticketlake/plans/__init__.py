"""ticketlake.plans"""
