"""ticketlake.operators"""
