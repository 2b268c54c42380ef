from ticketmill.cli import main

main()
