from pushback.cli import main

main()
